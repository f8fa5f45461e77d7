-- Most-checked task per day, ties kept.
WITH counts AS (
    SELECT date, task, count(*) AS n FROM (SELECT DISTINCT * FROM checks) WHERE date IS NOT NULL GROUP BY 1, 2
)
SELECT date AS day, task FROM (
    SELECT *, rank() OVER (PARTITION BY date ORDER BY n DESC) AS r FROM counts
) WHERE r = 1
