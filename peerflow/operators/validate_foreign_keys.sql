-- Non-NULL references that name no parent row, over the 14 references.
SELECT DISTINCT * FROM (
    SELECT 'tasks' AS table_name, 'foreign_key' AS rule, 'parent_task' AS column_name, title AS key FROM tasks
    WHERE parent_task IS NOT NULL AND parent_task NOT IN (SELECT title FROM tasks WHERE title IS NOT NULL)
    UNION ALL SELECT 'checks', 'foreign_key', 'peer', CAST(id AS VARCHAR) FROM checks
    WHERE peer IS NOT NULL AND NOT EXISTS (SELECT 1 FROM peers p WHERE p.nickname = checks.peer)
    UNION ALL SELECT 'checks', 'foreign_key', 'task', CAST(id AS VARCHAR) FROM checks
    WHERE task IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tasks t WHERE t.title = checks.task)
    UNION ALL SELECT 'p2p', 'foreign_key', 'check_id', CAST(id AS VARCHAR) FROM p2p
    WHERE check_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM checks c WHERE c.id = p2p.check_id)
    UNION ALL SELECT 'p2p', 'foreign_key', 'checking_peer', CAST(id AS VARCHAR) FROM p2p
    WHERE checking_peer IS NOT NULL AND NOT EXISTS (SELECT 1 FROM peers p WHERE p.nickname = p2p.checking_peer)
    UNION ALL SELECT 'verter', 'foreign_key', 'check_id', CAST(id AS VARCHAR) FROM verter
    WHERE check_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM checks c WHERE c.id = verter.check_id)
    UNION ALL SELECT 'transferred_points', 'foreign_key', 'checking_peer', CAST(id AS VARCHAR) FROM transferred_points t
    WHERE checking_peer IS NOT NULL AND NOT EXISTS (SELECT 1 FROM peers p WHERE p.nickname = t.checking_peer)
    UNION ALL SELECT 'transferred_points', 'foreign_key', 'checked_peer', CAST(id AS VARCHAR) FROM transferred_points t
    WHERE checked_peer IS NOT NULL AND NOT EXISTS (SELECT 1 FROM peers p WHERE p.nickname = t.checked_peer)
    UNION ALL SELECT 'friends', 'foreign_key', 'peer1', CAST(id AS VARCHAR) FROM friends f
    WHERE peer1 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM peers p WHERE p.nickname = f.peer1)
    UNION ALL SELECT 'friends', 'foreign_key', 'peer2', CAST(id AS VARCHAR) FROM friends f
    WHERE peer2 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM peers p WHERE p.nickname = f.peer2)
    UNION ALL SELECT 'recommendations', 'foreign_key', 'peer', CAST(id AS VARCHAR) FROM recommendations r
    WHERE peer IS NOT NULL AND NOT EXISTS (SELECT 1 FROM peers p WHERE p.nickname = r.peer)
    UNION ALL SELECT 'recommendations', 'foreign_key', 'recommended_peer', CAST(id AS VARCHAR) FROM recommendations r
    WHERE recommended_peer IS NOT NULL AND NOT EXISTS (SELECT 1 FROM peers p WHERE p.nickname = r.recommended_peer)
    UNION ALL SELECT 'xp', 'foreign_key', 'check_id', CAST(id AS VARCHAR) FROM xp
    WHERE check_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM checks c WHERE c.id = xp.check_id)
    UNION ALL SELECT 'time_tracking', 'foreign_key', 'peer', CAST(id AS VARCHAR) FROM time_tracking t
    WHERE peer IS NOT NULL AND NOT EXISTS (SELECT 1 FROM peers p WHERE p.nickname = t.peer)
)
