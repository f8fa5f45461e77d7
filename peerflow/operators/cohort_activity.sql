-- Peers of each starting month who make and pass checks in each later month.
WITH done AS (
  SELECT c.peer, date_trunc('month', c.date)::DATE AS m,
         EXISTS (SELECT 1 FROM p2p p WHERE p.check_id = c.id AND p.state = 'Success')
         AND (EXISTS (SELECT 1 FROM verter v WHERE v.check_id = c.id AND v.state = 'Success')
              OR NOT EXISTS (SELECT 1 FROM verter v WHERE v.check_id = c.id)) AS passed
  FROM checks c WHERE c.date IS NOT NULL),
cohorts AS (SELECT peer, min(m) AS c FROM done GROUP BY peer),
months AS (SELECT unnest(generate_series((SELECT min(m) FROM done), (SELECT max(m) FROM done), INTERVAL 1 MONTH))::DATE AS m)
SELECT k.c AS cohort_month, date_diff('month', k.c, months.m)::INT AS months_later,
       count(DISTINCT k.peer) AS cohort_peers, count(DISTINCT done.peer) AS active_peers,
       count(DISTINCT done.peer) FILTER (WHERE done.passed) AS passing_peers
FROM cohorts k JOIN months ON months.m >= k.c LEFT JOIN done ON done.peer = k.peer AND done.m = months.m
GROUP BY k.c, months.m
