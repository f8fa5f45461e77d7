-- Gate-log states other than 1, 2 or NULL.
SELECT DISTINCT 'time_tracking' AS table_name, 'visit_state' AS rule, 'state' AS column_name, CAST(id AS VARCHAR) AS key
FROM time_tracking WHERE state IS NOT NULL AND state NOT IN (1, 2)
