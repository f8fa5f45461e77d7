-- More than 1 exit from 2024-03-01 to 2024-03-31, not counting each day's final exit.
SELECT peer FROM (
    SELECT peer, date, count(*) - 1 AS extra
    FROM (SELECT DISTINCT * FROM time_tracking)
    WHERE state = 2 AND date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
    GROUP BY peer, date
) GROUP BY peer HAVING sum(extra) > 1
