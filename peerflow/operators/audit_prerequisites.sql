-- Checks without an earlier passed check of the prerequisite.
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
SELECT DISTINCT o.id, o.peer, o.task, tasks.parent_task
FROM outcomes o JOIN tasks ON tasks.title = o.task
WHERE parent_task IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM outcomes e WHERE e.peer = o.peer AND e.task = tasks.parent_task AND e.is_success AND e.id < o.id)
