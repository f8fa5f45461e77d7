-- Percent of birth-month entries made before noon, per month, padded month name.
SELECT rpad(monthname(e.date), 9, ' ') AS month,
       CAST((100 * count(*) FILTER (WHERE e.time_us < 43200000000)) // count(*) AS INTEGER) AS early_entries
FROM (SELECT DISTINCT * FROM time_tracking) e
JOIN peers p ON p.nickname = e.peer
WHERE e.state = 1 AND p.birthday IS NOT NULL AND month(p.birthday) = month(e.date)
GROUP BY month(e.date), monthname(e.date)
HAVING count(*) FILTER (WHERE e.time_us < 43200000000) > 0
