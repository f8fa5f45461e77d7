-- Ledger pairs whose stored points differ from the counted reviews.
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
