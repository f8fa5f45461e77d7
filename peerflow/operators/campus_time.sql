-- Closed visits, seconds on campus, open visits and stray exits per peer and day.
WITH g AS (
    SELECT DISTINCT * FROM time_tracking WHERE state IN (1, 2)
), o AS (
    SELECT peer, date, time_us, state,
           lead(state) OVER (PARTITION BY peer, date ORDER BY time_us, id) AS next_state,
           lead(time_us) OVER (PARTITION BY peer, date ORDER BY time_us, id) AS next_us,
           lag(state) OVER (PARTITION BY peer, date ORDER BY time_us, id) AS prev_state
    FROM g
)
SELECT peer, date,
       count(*) FILTER (WHERE state = 1 AND next_state = 2) AS visits,
       CAST(coalesce(sum(CASE WHEN state = 1 AND next_state = 2 THEN next_us - time_us END), 0) // 1000000 AS BIGINT)
           AS seconds,
       count(*) FILTER (WHERE state = 1 AND coalesce(next_state, 0) <> 2) AS open_visits,
       count(*) FILTER (WHERE state = 2 AND coalesce(prev_state, 0) <> 1) AS stray_exits
FROM o
GROUP BY peer, date
