-- Nicknames over 30 and titles over 50 characters.
SELECT DISTINCT * FROM (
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
)
