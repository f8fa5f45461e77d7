-- Every constraint violation of the ten tables in one report.
SELECT DISTINCT * FROM (
(SELECT DISTINCT * FROM (
    SELECT 'peers' AS table_name, 'not_null' AS rule, c AS column_name, nickname AS key
    FROM peers, (VALUES ('nickname'), ('birthday')) v(c)
    WHERE (c = 'nickname' AND nickname IS NULL) OR (c = 'birthday' AND birthday IS NULL)
    UNION ALL
    SELECT 'tasks', 'not_null', c, title FROM tasks, (VALUES ('title'), ('max_xp')) v(c)
    WHERE (c = 'title' AND title IS NULL) OR (c = 'max_xp' AND max_xp IS NULL)
    UNION ALL
    SELECT 'checks', 'not_null', c, CAST(id AS VARCHAR) FROM checks, (VALUES ('id'), ('peer'), ('task'), ('date')) v(c)
    WHERE (c = 'id' AND id IS NULL) OR (c = 'peer' AND peer IS NULL) OR (c = 'task' AND task IS NULL)
       OR (c = 'date' AND date IS NULL)
    UNION ALL
    SELECT 'p2p', 'not_null', c, CAST(id AS VARCHAR) FROM p2p,
        (VALUES ('id'), ('check_id'), ('checking_peer'), ('state'), ('time_us')) v(c)
    WHERE (c = 'id' AND id IS NULL) OR (c = 'check_id' AND check_id IS NULL)
       OR (c = 'checking_peer' AND checking_peer IS NULL) OR (c = 'state' AND state IS NULL)
       OR (c = 'time_us' AND time_us IS NULL)
    UNION ALL
    SELECT 'verter', 'not_null', c, CAST(id AS VARCHAR) FROM verter,
        (VALUES ('id'), ('check_id'), ('state'), ('time_us')) v(c)
    WHERE (c = 'id' AND id IS NULL) OR (c = 'check_id' AND check_id IS NULL)
       OR (c = 'state' AND state IS NULL) OR (c = 'time_us' AND time_us IS NULL)
    UNION ALL
    SELECT 'transferred_points', 'not_null', c, CAST(id AS VARCHAR) FROM transferred_points,
        (VALUES ('id'), ('checking_peer'), ('checked_peer'), ('points_amount')) v(c)
    WHERE (c = 'id' AND id IS NULL) OR (c = 'checking_peer' AND checking_peer IS NULL)
       OR (c = 'checked_peer' AND checked_peer IS NULL) OR (c = 'points_amount' AND points_amount IS NULL)
    UNION ALL
    SELECT 'friends', 'not_null', c, CAST(id AS VARCHAR) FROM friends, (VALUES ('id'), ('peer1'), ('peer2')) v(c)
    WHERE (c = 'id' AND id IS NULL) OR (c = 'peer1' AND peer1 IS NULL) OR (c = 'peer2' AND peer2 IS NULL)
    UNION ALL
    SELECT 'recommendations', 'not_null', c, CAST(id AS VARCHAR) FROM recommendations,
        (VALUES ('id'), ('peer'), ('recommended_peer')) v(c)
    WHERE (c = 'id' AND id IS NULL) OR (c = 'peer' AND peer IS NULL)
       OR (c = 'recommended_peer' AND recommended_peer IS NULL)
    UNION ALL
    SELECT 'xp', 'not_null', c, CAST(id AS VARCHAR) FROM xp, (VALUES ('id'), ('check_id'), ('xp_amount')) v(c)
    WHERE (c = 'id' AND id IS NULL) OR (c = 'check_id' AND check_id IS NULL) OR (c = 'xp_amount' AND xp_amount IS NULL)
    UNION ALL
    SELECT 'time_tracking', 'not_null', c, CAST(id AS VARCHAR) FROM time_tracking,
        (VALUES ('id'), ('peer'), ('date'), ('time_us')) v(c)
    WHERE (c = 'id' AND id IS NULL) OR (c = 'peer' AND peer IS NULL) OR (c = 'date' AND date IS NULL)
       OR (c = 'time_us' AND time_us IS NULL)
))
UNION ALL
(SELECT 'peers' AS table_name, 'primary_key' AS rule, 'nickname' AS column_name, nickname AS key
FROM peers WHERE nickname IS NOT NULL GROUP BY nickname HAVING count(*) > 1
UNION ALL SELECT 'tasks', 'primary_key', 'title', title FROM tasks WHERE title IS NOT NULL GROUP BY title HAVING count(*) > 1
UNION ALL SELECT 'checks', 'primary_key', 'id', CAST(id AS VARCHAR) FROM checks WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'p2p', 'primary_key', 'id', CAST(id AS VARCHAR) FROM p2p WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'verter', 'primary_key', 'id', CAST(id AS VARCHAR) FROM verter WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'transferred_points', 'primary_key', 'id', CAST(id AS VARCHAR) FROM transferred_points WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'friends', 'primary_key', 'id', CAST(id AS VARCHAR) FROM friends WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'recommendations', 'primary_key', 'id', CAST(id AS VARCHAR) FROM recommendations WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'xp', 'primary_key', 'id', CAST(id AS VARCHAR) FROM xp WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'time_tracking', 'primary_key', 'id', CAST(id AS VARCHAR) FROM time_tracking WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
(SELECT DISTINCT * FROM (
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
))
UNION ALL
(SELECT DISTINCT * FROM (
    SELECT 'p2p' AS table_name, 'status' AS rule, 'state' AS column_name, CAST(id AS VARCHAR) AS key FROM p2p
    WHERE state IS NOT NULL AND state NOT IN ('Start', 'Success', 'Failure')
    UNION ALL
    SELECT 'verter', 'status', 'state', CAST(id AS VARCHAR) FROM verter
    WHERE state IS NOT NULL AND state NOT IN ('Start', 'Success', 'Failure')
))
UNION ALL
(SELECT DISTINCT 'time_tracking' AS table_name, 'visit_state' AS rule, 'state' AS column_name, CAST(id AS VARCHAR) AS key
FROM time_tracking WHERE state IS NOT NULL AND state NOT IN (1, 2))
UNION ALL
(SELECT DISTINCT * FROM (
    SELECT 'peers' AS table_name, 'length' AS rule, 'nickname' AS column_name, nickname AS key FROM peers WHERE length(nickname) > 30
    UNION ALL SELECT 'tasks', 'length', 'title', title FROM tasks WHERE length(title) > 50
    UNION ALL SELECT 'tasks', 'length', 'parent_task', title FROM tasks WHERE length(parent_task) > 50
    UNION ALL SELECT 'checks', 'length', 'peer', CAST(id AS VARCHAR) FROM checks WHERE length(peer) > 30
    UNION ALL SELECT 'checks', 'length', 'task', CAST(id AS VARCHAR) FROM checks WHERE length(task) > 50
    UNION ALL SELECT 'p2p', 'length', 'checking_peer', CAST(id AS VARCHAR) FROM p2p WHERE length(checking_peer) > 30
    UNION ALL SELECT 'transferred_points', 'length', 'checking_peer', CAST(id AS VARCHAR) FROM transferred_points WHERE length(checking_peer) > 30
    UNION ALL SELECT 'transferred_points', 'length', 'checked_peer', CAST(id AS VARCHAR) FROM transferred_points WHERE length(checked_peer) > 30
    UNION ALL SELECT 'friends', 'length', 'peer1', CAST(id AS VARCHAR) FROM friends WHERE length(peer1) > 30
    UNION ALL SELECT 'friends', 'length', 'peer2', CAST(id AS VARCHAR) FROM friends WHERE length(peer2) > 30
    UNION ALL SELECT 'recommendations', 'length', 'peer', CAST(id AS VARCHAR) FROM recommendations WHERE length(peer) > 30
    UNION ALL SELECT 'recommendations', 'length', 'recommended_peer', CAST(id AS VARCHAR) FROM recommendations WHERE length(recommended_peer) > 30
    UNION ALL SELECT 'time_tracking', 'length', 'peer', CAST(id AS VARCHAR) FROM time_tracking WHERE length(peer) > 30
))
)
