-- Each peer's latest gate row, and whether it is an entry on the latest day of all.
WITH gates AS (SELECT DISTINCT * FROM time_tracking WHERE state IN (1, 2)),
placed AS (SELECT *, row_number() OVER (PARTITION BY peer ORDER BY date DESC, time_us DESC, id DESC) AS place FROM gates)
SELECT peer, date AS last_date, time_us AS last_us, state = 1 AND date = (SELECT max(date) FROM gates) AS on_campus
FROM placed WHERE place = 1
