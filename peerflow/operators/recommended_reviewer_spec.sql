-- Mutual friendship, one vote per distinct friend.
WITH fr AS (
    SELECT peer1 AS p, peer2 AS q FROM friends UNION SELECT peer2, peer1 FROM friends
), votes AS (
    SELECT fr.p AS peer, r.recommended_peer, count(DISTINCT fr.q) AS n
    FROM fr JOIN recommendations r ON r.peer = fr.q
    WHERE fr.p <> fr.q AND r.recommended_peer <> fr.p
    GROUP BY 1, 2
)
SELECT peer, recommended_peer FROM votes v
WHERE n = (SELECT max(n) FROM votes w WHERE w.peer = v.peer)
ORDER BY peer, recommended_peer
