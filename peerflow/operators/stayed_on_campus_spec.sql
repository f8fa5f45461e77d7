-- Entered on 2024-03-12 and left at most once.
SELECT peer FROM (SELECT DISTINCT * FROM time_tracking)
WHERE date = DATE '2024-03-12'
GROUP BY peer
HAVING count(*) FILTER (WHERE state = 1) >= 1 AND count(*) FILTER (WHERE state = 2) <= 1
