-- Per task: attempts, outcomes, peers who passed, average attempts up to the first pass.
WITH c AS (
    SELECT c.id, c.peer, c.task,
           (EXISTS (SELECT 1 FROM p2p p WHERE p.check_id = c.id AND p.state = 'Success')
            AND (EXISTS (SELECT 1 FROM verter v WHERE v.check_id = c.id AND v.state = 'Success')
                 OR NOT EXISTS (SELECT 1 FROM verter v WHERE v.check_id = c.id))) AS ok,
           (EXISTS (SELECT 1 FROM p2p p WHERE p.check_id = c.id AND p.state = 'Failure')
            OR EXISTS (SELECT 1 FROM verter v WHERE v.check_id = c.id AND v.state = 'Failure')) AS bad
    FROM (SELECT DISTINCT * FROM checks) c
), tries AS (
    SELECT a.peer, a.task, count(*) AS n
    FROM c a
    WHERE a.id <= (SELECT min(b.id) FROM c b WHERE b.peer = a.peer AND b.task = a.task AND b.ok)
    GROUP BY a.peer, a.task
)
SELECT task, count(*) AS attempts,
       count(*) FILTER (WHERE ok) AS passed,
       count(*) FILTER (WHERE bad) AS failed,
       count(*) FILTER (WHERE NOT ok AND NOT bad) AS pending,
       coalesce((SELECT count(*) FROM tries WHERE tries.task = c.task), 0) AS peers_passed,
       CAST((SELECT round(CAST(sum(n) AS DECIMAL(38, 6)) / count(*), 2) FROM tries WHERE tries.task = c.task)
            AS DECIMAL(18, 2)) AS avg_attempts_to_pass
FROM c
GROUP BY task
