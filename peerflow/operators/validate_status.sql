-- Review and test states other than exactly Start, Success or Failure.
SELECT DISTINCT * FROM (
    SELECT 'p2p' AS table_name, 'status' AS rule, 'state' AS column_name, CAST(id AS VARCHAR) AS key FROM p2p
    WHERE state IS NOT NULL AND state NOT IN ('Start', 'Success', 'Failure')
    UNION ALL
    SELECT 'verter', 'status', 'state', CAST(id AS VARCHAR) FROM verter
    WHERE state IS NOT NULL AND state NOT IN ('Start', 'Success', 'Failure')
)
