-- Offending rows per audit, seven rows.
SELECT 'audit_task_tree' AS audit, count(*) AS offending_rows FROM (
WITH RECURSIVE reach(title) AS (
    SELECT title FROM tasks WHERE parent_task IS NULL
    UNION
    SELECT t.title FROM tasks t JOIN reach r ON t.parent_task = r.title
)
SELECT title, 'root' AS issue FROM tasks
WHERE parent_task IS NULL AND (SELECT count(*) FROM tasks WHERE parent_task IS NULL) <> 1
UNION
SELECT title, 'unreachable' FROM tasks WHERE title NOT IN (SELECT title FROM reach)
)
UNION ALL
SELECT 'audit_p2p_stages' AS audit, count(*) AS offending_rows FROM (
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
)
UNION ALL
SELECT 'audit_open_reviews' AS audit, count(*) AS offending_rows FROM (
WITH open_checks AS (
    SELECT check_id FROM p2p GROUP BY check_id
    HAVING bool_or(state = 'Start') AND NOT coalesce(bool_or(state IN ('Success', 'Failure')), false)
), reviewers AS (
    SELECT DISTINCT p.check_id, p.checking_peer FROM p2p p
    WHERE p.state = 'Start' AND p.check_id IN (SELECT check_id FROM open_checks)
)
SELECT c.peer, c.task, r.checking_peer, count(*) AS open_reviews
FROM reviewers r JOIN (SELECT DISTINCT * FROM checks) c ON c.id = r.check_id
GROUP BY 1, 2, 3 HAVING count(*) > 1
)
UNION ALL
SELECT 'audit_verter_stages' AS audit, count(*) AS offending_rows FROM (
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
)
UNION ALL
SELECT 'audit_ledger' AS audit, count(*) AS offending_rows FROM (
WITH stored AS (
    SELECT checking_peer, checked_peer, CAST(sum(points_amount) AS BIGINT) AS stored_points
    FROM transferred_points GROUP BY 1, 2
), counted AS (
    SELECT p.checking_peer, c.peer AS checked_peer, count(*) AS counted_points
    FROM (SELECT DISTINCT * FROM p2p WHERE state = 'Start') p JOIN (SELECT DISTINCT id, peer FROM checks) c ON c.id = p.check_id
    GROUP BY 1, 2
)
SELECT coalesce(s.checking_peer, k.checking_peer) AS checking_peer,
       coalesce(s.checked_peer, k.checked_peer) AS checked_peer,
       s.stored_points, k.counted_points
FROM stored s FULL OUTER JOIN counted k ON s.checking_peer = k.checking_peer AND s.checked_peer = k.checked_peer
WHERE coalesce(s.stored_points, 0) <> coalesce(k.counted_points, 0)
)
UNION ALL
SELECT 'audit_xp' AS audit, count(*) AS offending_rows FROM (
WITH x AS (SELECT DISTINCT * FROM xp WHERE check_id IN (SELECT id FROM checks)), c AS (SELECT DISTINCT * FROM checks)
SELECT x.id, x.check_id, x.xp_amount,
       NOT (EXISTS (SELECT 1 FROM p2p p WHERE p.check_id = x.check_id AND p.state = 'Success')
            AND (EXISTS (SELECT 1 FROM verter v WHERE v.check_id = x.check_id AND v.state = 'Success')
                 OR NOT EXISTS (SELECT 1 FROM verter v WHERE v.check_id = x.check_id))) AS not_successful,
       coalesce(x.xp_amount > (SELECT t.max_xp FROM tasks t WHERE t.title = c.task), false) AS above_max
FROM x JOIN c ON c.id = x.check_id
WHERE NOT (EXISTS (SELECT 1 FROM p2p p WHERE p.check_id = x.check_id AND p.state = 'Success')
           AND (EXISTS (SELECT 1 FROM verter v WHERE v.check_id = x.check_id AND v.state = 'Success')
                OR NOT EXISTS (SELECT 1 FROM verter v WHERE v.check_id = x.check_id)))
   OR coalesce(x.xp_amount > (SELECT t.max_xp FROM tasks t WHERE t.title = c.task), false)
)
UNION ALL
SELECT 'audit_visits' AS audit, count(*) AS offending_rows FROM (
SELECT peer, date, count(*) FILTER (WHERE state = 1) AS entries, count(*) FILTER (WHERE state = 2) AS exits
FROM (SELECT DISTINCT * FROM time_tracking)
GROUP BY peer, date
HAVING count(*) FILTER (WHERE state = 1) <> count(*) FILTER (WHERE state = 2)
)
