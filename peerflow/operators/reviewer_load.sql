-- Review Starts per reviewer and week, with the share of that week's reviews.
WITH r AS (
    SELECT p.checking_peer, date_trunc('week', c.date) AS week
    FROM (SELECT DISTINCT * FROM p2p WHERE state = 'Start') p
    JOIN (SELECT DISTINCT id, date FROM checks WHERE date IS NOT NULL) c ON c.id = p.check_id
), load AS (
    SELECT checking_peer, CAST(week AS DATE) AS week, count(*) AS reviews FROM r GROUP BY 1, 2
)
SELECT checking_peer, week, reviews,
       CAST((reviews * 20000 + sum(reviews) OVER (PARTITION BY week)) // (2 * sum(reviews) OVER (PARTITION BY week))
            AS DECIMAL(18, 0)) * 0.01 AS share_pct
FROM load
