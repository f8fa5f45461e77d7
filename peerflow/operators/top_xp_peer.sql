-- Peer or peers with the highest total XP.
WITH totals AS (
    SELECT c.peer, CAST(sum(x.xp_amount) AS BIGINT) AS xp
    FROM (SELECT DISTINCT * FROM xp) x JOIN (SELECT DISTINCT * FROM checks) c ON c.id = x.check_id
    GROUP BY c.peer
)
SELECT peer, xp FROM totals WHERE xp = (SELECT max(xp) FROM totals)
