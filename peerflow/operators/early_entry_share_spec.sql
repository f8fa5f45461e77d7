-- Per birth month, percent of entries before noon; unpadded month name.
SELECT monthname(p.birthday) AS month,
       CAST((100 * count(*) FILTER (WHERE e.time_us < 43200000000)) // count(*) AS INTEGER) AS early_entries
FROM (SELECT DISTINCT * FROM time_tracking) e
JOIN peers p ON p.nickname = e.peer
WHERE e.state = 1 AND p.birthday IS NOT NULL
GROUP BY month(p.birthday), monthname(p.birthday)
