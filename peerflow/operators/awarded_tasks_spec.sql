-- Awards of successful checks only.
WITH ok AS (
    SELECT c.* FROM (SELECT DISTINCT * FROM checks) c
    WHERE EXISTS (SELECT 1 FROM p2p p WHERE p.check_id = c.id AND p.state = 'Success')
      AND (EXISTS (SELECT 1 FROM verter v WHERE v.check_id = c.id AND v.state = 'Success')
           OR NOT EXISTS (SELECT 1 FROM verter v WHERE v.check_id = c.id))
)
SELECT ok.peer, split_part(ok.task, '_', 1) AS task, x.xp_amount AS xp
FROM (SELECT DISTINCT * FROM xp) x JOIN ok ON ok.id = x.check_id
