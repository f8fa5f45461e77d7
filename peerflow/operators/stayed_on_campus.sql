-- Entered on 2024-03-12 and no exit that day.
SELECT DISTINCT peer FROM time_tracking WHERE date = DATE '2024-03-12' AND state = 1
EXCEPT
SELECT DISTINCT peer FROM time_tracking WHERE date = DATE '2024-03-12' AND state = 2
