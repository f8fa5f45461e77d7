-- Points change of every peer from the pairwise net transfers.
WITH net AS (
    SELECT least(checking_peer, checked_peer) AS peer1, greatest(checking_peer, checked_peer) AS peer2,
           sum(CASE WHEN checking_peer = checked_peer THEN 0
                    WHEN checking_peer < checked_peer THEN points_amount
                    ELSE -points_amount END) AS points_amount
    FROM transferred_points GROUP BY 1, 2
), shares AS (
    SELECT peer1 AS peer, points_amount AS v FROM net
    UNION ALL
    SELECT peer2, -points_amount FROM net
)
SELECT p.nickname AS peer, CAST(coalesce(sum(s.v), 0) AS BIGINT) AS points_change
FROM peers p LEFT JOIN shares s ON s.peer = p.nickname
GROUP BY p.nickname
ORDER BY points_change DESC, peer DESC
