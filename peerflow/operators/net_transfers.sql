-- Net points per unordered pair, smaller name first: points of the larger name count against the pair.
SELECT least(checking_peer, checked_peer) AS peer1,
       greatest(checking_peer, checked_peer) AS peer2,
       CAST(sum(CASE WHEN checking_peer = checked_peer THEN 0
                     WHEN checking_peer < checked_peer THEN points_amount
                     ELSE -points_amount END) AS BIGINT) AS points_amount
FROM transferred_points
GROUP BY ALL
