-- Key values held by more than one row.
SELECT 'peers' AS table_name, 'primary_key' AS rule, 'nickname' AS column_name, nickname AS key
FROM peers WHERE nickname IS NOT NULL GROUP BY nickname HAVING count(*) > 1
UNION ALL SELECT 'tasks', 'primary_key', 'title', title FROM tasks WHERE title IS NOT NULL GROUP BY title HAVING count(*) > 1
UNION ALL SELECT 'checks', 'primary_key', 'id', CAST(id AS VARCHAR) FROM checks WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'p2p', 'primary_key', 'id', CAST(id AS VARCHAR) FROM p2p WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'verter', 'primary_key', 'id', CAST(id AS VARCHAR) FROM verter WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'transferred_points', 'primary_key', 'id', CAST(id AS VARCHAR) FROM transferred_points WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'friends', 'primary_key', 'id', CAST(id AS VARCHAR) FROM friends WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'recommendations', 'primary_key', 'id', CAST(id AS VARCHAR) FROM recommendations WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'xp', 'primary_key', 'id', CAST(id AS VARCHAR) FROM xp WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'time_tracking', 'primary_key', 'id', CAST(id AS VARCHAR) FROM time_tracking WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
