-- Checks whose review is not one Start then at most one result.
WITH p AS (SELECT DISTINCT * FROM p2p), s AS (
    SELECT c.id AS check_id,
           count(p.id) FILTER (WHERE p.state = 'Start') AS start_rows,
           count(p.id) FILTER (WHERE p.state IN ('Success', 'Failure')) AS result_rows,
           coalesce(min(p.id) FILTER (WHERE p.state IN ('Success', 'Failure'))
                    < min(p.id) FILTER (WHERE p.state = 'Start'), false) AS result_first
    FROM (SELECT DISTINCT id FROM checks) c LEFT JOIN p ON p.check_id = c.id
    GROUP BY c.id
)
SELECT * FROM s WHERE start_rows <> 1 OR result_rows > 1 OR result_first
