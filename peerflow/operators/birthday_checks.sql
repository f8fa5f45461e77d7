-- Truncated percent of birthday checks that passed and that failed.
WITH outcome AS (
    SELECT c.id, c.peer, c.date,
           (EXISTS (SELECT 1 FROM p2p p WHERE p.check_id = c.id AND p.state = 'Success')
            AND (EXISTS (SELECT 1 FROM verter v WHERE v.check_id = c.id AND v.state = 'Success')
                 OR NOT EXISTS (SELECT 1 FROM verter v WHERE v.check_id = c.id))) AS ok,
           (EXISTS (SELECT 1 FROM p2p p WHERE p.check_id = c.id AND p.state = 'Failure')
            OR EXISTS (SELECT 1 FROM verter v WHERE v.check_id = c.id AND v.state = 'Failure')) AS bad
    FROM (SELECT DISTINCT * FROM checks) c
), bday AS (
    SELECT o.* FROM outcome o JOIN peers p ON p.nickname = o.peer
    WHERE p.birthday IS NOT NULL AND month(p.birthday) = month(o.date) AND day(p.birthday) = day(o.date)
)
SELECT CAST(CASE WHEN count(*) > 0 THEN (100 * count(*) FILTER (WHERE ok)) // count(*) END AS BIGINT) AS successful,
       CAST(CASE WHEN count(*) > 0 THEN (100 * count(*) FILTER (WHERE bad)) // count(*) END AS BIGINT) AS unsuccessful
FROM bday
