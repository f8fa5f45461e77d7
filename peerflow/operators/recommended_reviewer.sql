-- The candidates ranked first by votes, where a friends row lends peer2 the recommendations of peer1.
SELECT friend AS peer, candidate AS recommended_peer
FROM (
    SELECT friends.peer2 AS friend, recommended_peer AS candidate, rank() OVER (PARTITION BY friends.peer2 ORDER BY count(*) DESC) AS place
    FROM recommendations
    JOIN friends ON friends.peer1 = recommendations.peer
    SEMI JOIN peers ON peers.nickname = friends.peer1
    WHERE recommended_peer != friends.peer2
    GROUP BY friends.peer2, recommended_peer
)
WHERE place = 1
ORDER BY ALL
