-- Days with a run of at least 3 lucky checks in a row by (start_us, id), pending checks skipped.
WITH o AS (
    SELECT c.id, c.task, c.date,
           (SELECT min(time_us) FROM p2p p WHERE p.check_id = c.id) AS start_us,
           (EXISTS (SELECT 1 FROM p2p p WHERE p.check_id = c.id AND p.state = 'Success')
            AND (EXISTS (SELECT 1 FROM verter v WHERE v.check_id = c.id AND v.state = 'Success')
                 OR NOT EXISTS (SELECT 1 FROM verter v WHERE v.check_id = c.id))) AS ok,
           (EXISTS (SELECT 1 FROM p2p p WHERE p.check_id = c.id AND p.state = 'Failure')
            OR EXISTS (SELECT 1 FROM verter v WHERE v.check_id = c.id AND v.state = 'Failure')) AS bad,
           (SELECT max(xp_amount) FROM xp WHERE xp.check_id = c.id) AS best,
           (SELECT max(max_xp) FROM tasks t WHERE t.title = c.task) AS max_xp
    FROM (SELECT DISTINCT * FROM checks) c
), seq AS (
    SELECT date, start_us, id,
           coalesce(ok AND NOT bad AND max_xp > 0 AND best >= 0.8 * max_xp, false) AS lucky
    FROM o WHERE date IS NOT NULL AND start_us IS NOT NULL AND (ok OR bad)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY start_us, id)
            - row_number() OVER (PARTITION BY date, lucky ORDER BY start_us, id) AS grp
    FROM seq
)
SELECT DISTINCT date AS lucky_day FROM numbered WHERE lucky
GROUP BY date, grp HAVING count(*) >= 3
