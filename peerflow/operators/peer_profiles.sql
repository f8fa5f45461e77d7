-- Everything known about each peer, one subquery per number.
WITH outcome AS (
  SELECT c.id, c.peer, c.task,
         EXISTS (SELECT 1 FROM p2p p WHERE p.check_id = c.id AND p.state = 'Success')
         AND (EXISTS (SELECT 1 FROM verter v WHERE v.check_id = c.id AND v.state = 'Success')
              OR NOT EXISTS (SELECT 1 FROM verter v WHERE v.check_id = c.id)) AS passed,
         EXISTS (SELECT 1 FROM p2p p WHERE p.check_id = c.id AND p.state = 'Failure')
         OR EXISTS (SELECT 1 FROM verter v WHERE v.check_id = c.id AND v.state = 'Failure') AS failed
  FROM (SELECT DISTINCT * FROM checks) c),
awards AS (SELECT DISTINCT * FROM xp), starts AS (SELECT DISTINCT * FROM p2p WHERE state = 'Start'),
ledger AS (SELECT DISTINCT * FROM transferred_points)
SELECT n.nickname AS peer,
  coalesce((SELECT sum(a.xp_amount) FROM awards a JOIN outcome o ON o.id = a.check_id WHERE o.peer = n.nickname), 0)::BIGINT AS xp,
  (SELECT count(DISTINCT o.task) FROM outcome o WHERE o.peer = n.nickname AND o.passed) AS passed_tasks,
  (SELECT count(*) FROM outcome o WHERE o.peer = n.nickname AND o.failed) AS failed_checks,
  (SELECT count(*) FROM outcome o WHERE o.peer = n.nickname AND NOT o.passed AND NOT o.failed) AS pending_checks,
  (coalesce((SELECT sum(points_amount) FROM ledger l WHERE l.checking_peer = n.nickname), 0)
   - coalesce((SELECT sum(points_amount) FROM ledger l WHERE l.checked_peer = n.nickname), 0))::BIGINT AS points_change,
  (SELECT count(*) FROM starts s WHERE s.checking_peer = n.nickname AND s.check_id IN (SELECT id FROM checks)) AS reviews_given,
  (SELECT count(DISTINCT CASE WHEN f.peer1 = n.nickname THEN f.peer2 ELSE f.peer1 END) FROM friends f
   WHERE f.peer1 <> f.peer2 AND (f.peer1 = n.nickname OR f.peer2 = n.nickname)) AS friends,
  (SELECT count(DISTINCT r.peer) FROM recommendations r WHERE r.recommended_peer = n.nickname AND r.peer <> n.nickname) AS recommended_by,
  (SELECT count(DISTINCT g.date) FROM time_tracking g WHERE g.peer = n.nickname AND g.state = 1) AS campus_days
FROM (SELECT DISTINCT nickname FROM peers) n
