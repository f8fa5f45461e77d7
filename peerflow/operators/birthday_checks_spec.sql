-- Percent of peers who ever passed, and ever failed, a check on their birthday.
WITH outcome AS (
    SELECT c.id, c.peer, c.date,
           (EXISTS (SELECT 1 FROM p2p p WHERE p.check_id = c.id AND p.state = 'Success')
            AND (EXISTS (SELECT 1 FROM verter v WHERE v.check_id = c.id AND v.state = 'Success')
                 OR NOT EXISTS (SELECT 1 FROM verter v WHERE v.check_id = c.id))) AS ok,
           (EXISTS (SELECT 1 FROM p2p p WHERE p.check_id = c.id AND p.state = 'Failure')
            OR EXISTS (SELECT 1 FROM verter v WHERE v.check_id = c.id AND v.state = 'Failure')) AS bad
    FROM (SELECT DISTINCT * FROM checks) c
), pp AS (
    SELECT p.nickname,
           coalesce(bool_or(o.ok), false) AS passed,
           coalesce(bool_or(o.bad), false) AS failed
    FROM (SELECT DISTINCT nickname, birthday FROM peers) p
    LEFT JOIN outcome o ON o.peer = p.nickname
         AND month(o.date) = month(p.birthday) AND day(o.date) = day(p.birthday)
    GROUP BY p.nickname
)
SELECT CAST(round(100.0 * count(*) FILTER (WHERE passed) / count(*), 2) AS DECIMAL(5, 2)) AS passed_pct,
       CAST(round(100.0 * count(*) FILTER (WHERE failed) / count(*), 2) AS DECIMAL(5, 2)) AS failed_pct
FROM pp
