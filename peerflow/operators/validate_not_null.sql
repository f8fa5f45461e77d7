-- NULLs in required columns of the ten tables.
SELECT DISTINCT * FROM (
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
)
