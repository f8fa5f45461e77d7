-- Every pair of a peer and a task, reduced to those not passed whose prerequisite is.
WITH outcomes AS (
    SELECT c.id, c.peer, c.task, c.date,
           (SELECT min(p.time_us) FROM p2p p WHERE p.check_id = c.id) AS start_us,
           (EXISTS (SELECT 1 FROM p2p p WHERE p.check_id = c.id AND p.state = 'Success')
            AND (EXISTS (SELECT 1 FROM verter v WHERE v.check_id = c.id AND v.state = 'Success')
                 OR NOT EXISTS (SELECT 1 FROM verter v WHERE v.check_id = c.id))) AS is_success,
           (EXISTS (SELECT 1 FROM p2p p WHERE p.check_id = c.id AND p.state = 'Failure')
            OR EXISTS (SELECT 1 FROM verter v WHERE v.check_id = c.id AND v.state = 'Failure')) AS is_failure
    FROM (SELECT DISTINCT * FROM checks) c
), passed AS (SELECT DISTINCT peer, task FROM outcomes WHERE is_success)
SELECT DISTINCT nickname AS peer, title AS task
FROM peers, tasks
WHERE (nickname, title) NOT IN (SELECT (peer, task) FROM passed)
  AND (parent_task IS NULL OR (nickname, parent_task) IN (SELECT (peer, task) FROM passed))
