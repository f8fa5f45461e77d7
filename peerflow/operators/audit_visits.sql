-- Peer-days whose entries and exits differ.
SELECT peer, date, count(*) FILTER (WHERE state = 1) AS entries, count(*) FILTER (WHERE state = 2) AS exits
FROM (SELECT DISTINCT * FROM time_tracking)
GROUP BY peer, date
HAVING count(*) FILTER (WHERE state = 1) <> count(*) FILTER (WHERE state = 2)
