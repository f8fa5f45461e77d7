-- Every distinct award with its peer and task code.
SELECT c.peer, split_part(c.task, '_', 1) AS task, x.xp_amount AS xp
FROM (SELECT DISTINCT * FROM xp) x
JOIN (SELECT DISTINCT * FROM checks) c ON c.id = x.check_id
