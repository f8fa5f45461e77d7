-- Days with at least 3 awards of at least 80% of a title occurring in the check's task.
WITH c AS (
    SELECT DISTINCT * FROM checks
    WHERE date IS NOT NULL AND id IN (SELECT check_id FROM p2p)
)
SELECT c.date AS lucky_day
FROM (SELECT DISTINCT * FROM xp) x
JOIN c ON c.id = x.check_id
JOIN tasks t ON c.task LIKE '%' || t.title || '%'
WHERE x.xp_amount IS NOT NULL AND t.max_xp > 0 AND x.xp_amount >= 0.8 * t.max_xp
GROUP BY c.date
HAVING count(*) >= 3
