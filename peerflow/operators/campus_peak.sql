-- Peers inside after each moment of a day: the last gate row of a moment counts, and its change is added up.
WITH states AS (
    SELECT date, peer, time_us, CAST(arg_max(state, id) = 1 AS INT) AS inside
    FROM time_tracking WHERE state IN (1, 2) AND time_us IS NOT NULL AND date IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT date, time_us, inside - lag(inside, 1, 0) OVER (PARTITION BY date, peer ORDER BY time_us) AS change FROM states
), present AS (
    SELECT DISTINCT date, time_us, sum(change) OVER (PARTITION BY date ORDER BY time_us) AS n FROM changes
)
SELECT date, CAST(max(n) AS BIGINT) AS peak_peers, arg_max(time_us, (n, -time_us)) AS peak_us
FROM present GROUP BY date HAVING max(n) > 0
