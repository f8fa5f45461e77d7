-- At least 3 entries before 09:00:00.
SELECT peer FROM (SELECT DISTINCT * FROM time_tracking)
WHERE state = 1 AND time_us < 32400000000
GROUP BY peer HAVING count(*) >= 3
