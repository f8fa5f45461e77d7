-- Peers who passed every task of block 'C', dated by the last first-pass date.
WITH block AS (
    SELECT title FROM tasks WHERE regexp_full_match(title, '(?is)C[0-9]+_.+')
), ok AS (
    SELECT c.* FROM (SELECT DISTINCT * FROM checks) c
    WHERE EXISTS (SELECT 1 FROM p2p p WHERE p.check_id = c.id AND p.state = 'Success')
      AND (EXISTS (SELECT 1 FROM verter v WHERE v.check_id = c.id AND v.state = 'Success')
           OR NOT EXISTS (SELECT 1 FROM verter v WHERE v.check_id = c.id))
), firsts AS (
    SELECT ok.peer, ok.task, min(ok.date) AS d FROM ok JOIN block b ON b.title = ok.task GROUP BY 1, 2
)
SELECT peer, max(d) AS date FROM firsts
GROUP BY peer
HAVING count(*) = (SELECT count(*) FROM block)
ORDER BY date
