-- Tested passes of each reviewer, those that the test failed, and how many the tasks let one expect.
WITH tested AS (
  SELECT DISTINCT p.checking_peer, p.check_id, c.task,
         EXISTS (SELECT 1 FROM verter v WHERE v.check_id = c.id AND v.state = 'Failure') AS failed
  FROM p2p p JOIN checks c ON c.id = p.check_id
  WHERE p.state = 'Success' AND EXISTS (SELECT 1 FROM verter v WHERE v.check_id = c.id AND v.state IN ('Success', 'Failure'))),
shares AS (SELECT *, avg(failed::INT) OVER (PARTITION BY task) AS share FROM tested)
SELECT checking_peer, count(*) AS tested_passes, count(*) FILTER (WHERE failed) AS overturned, sum(share) AS expected_overturned
FROM shares GROUP BY checking_peer
