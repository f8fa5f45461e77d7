-- Checks with tests that are not one Start then at most one result after a passed review.
WITH v AS (SELECT DISTINCT * FROM verter), s AS (
    SELECT v.check_id,
           count(*) FILTER (WHERE v.state = 'Start') AS start_rows,
           count(*) FILTER (WHERE v.state IN ('Success', 'Failure')) AS result_rows,
           coalesce(min(v.id) FILTER (WHERE v.state IN ('Success', 'Failure'))
                    < min(v.id) FILTER (WHERE v.state = 'Start'), false) AS result_first,
           EXISTS (SELECT 1 FROM p2p p WHERE p.check_id = v.check_id AND p.state = 'Success') AS p2p_success
    FROM v WHERE v.check_id IN (SELECT id FROM checks)
    GROUP BY v.check_id
)
SELECT * FROM s WHERE start_rows <> 1 OR result_rows > 1 OR result_first OR NOT p2p_success
