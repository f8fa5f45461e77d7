-- Longest run of passes per peer, runs being told apart by the failures so far.
WITH outcomes AS (
    SELECT c.id, c.peer, c.task, c.date,
           (SELECT min(p.time_us) FROM p2p p WHERE p.check_id = c.id) AS start_us,
           (EXISTS (SELECT 1 FROM p2p p WHERE p.check_id = c.id AND p.state = 'Success')
            AND (EXISTS (SELECT 1 FROM verter v WHERE v.check_id = c.id AND v.state = 'Success')
                 OR NOT EXISTS (SELECT 1 FROM verter v WHERE v.check_id = c.id))) AS is_success,
           (EXISTS (SELECT 1 FROM p2p p WHERE p.check_id = c.id AND p.state = 'Failure')
            OR EXISTS (SELECT 1 FROM verter v WHERE v.check_id = c.id AND v.state = 'Failure')) AS is_failure
    FROM (SELECT DISTINCT * FROM checks) c
)
SELECT peer, max(n) AS longest_streak
FROM (
    SELECT peer, failures, count(*) FILTER (is_success AND NOT is_failure) AS n
    FROM (SELECT *, count(*) FILTER (is_failure) OVER (PARTITION BY peer ORDER BY id) AS failures FROM outcomes)
    GROUP BY peer, failures
)
GROUP BY peer
