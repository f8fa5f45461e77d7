-- At least 3 exits from 2024-03-01 to 2024-03-31.
SELECT peer FROM (SELECT DISTINCT * FROM time_tracking)
WHERE state = 2 AND date BETWEEN DATE '2024-03-31' - INTERVAL 30 DAY AND DATE '2024-03-31'
GROUP BY peer HAVING count(*) >= 3
