-- (peer, task, reviewer) with more than one open review.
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
