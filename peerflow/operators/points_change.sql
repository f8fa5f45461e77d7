-- Earned minus paid points of every peer.
SELECT p.nickname AS peer,
       CAST(coalesce((SELECT sum(points_amount) FROM transferred_points t WHERE t.checking_peer = p.nickname), 0)
          - coalesce((SELECT sum(points_amount) FROM transferred_points t WHERE t.checked_peer = p.nickname), 0)
            AS BIGINT) AS points_change
FROM peers p
ORDER BY points_change DESC
