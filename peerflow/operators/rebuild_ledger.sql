-- Ledger recounted from Start rows of known checks.
SELECT p.checking_peer, c.peer AS checked_peer, count(*) AS points_amount
FROM (SELECT DISTINCT * FROM p2p WHERE state = 'Start') p JOIN (SELECT DISTINCT id, peer FROM checks) c ON c.id = p.check_id
GROUP BY 1, 2
