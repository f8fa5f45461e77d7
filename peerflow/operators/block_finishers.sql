-- Peers who passed the greatest title of block 'C', with their first passing date.
WITH outcome AS (
    SELECT c.id, c.peer, c.task, c.date,
           bool_or(p.state = 'Success') AS p_ok,
           bool_or(v.state = 'Success') AS v_ok,
           count(v.id) AS v_rows
    FROM (SELECT DISTINCT * FROM checks) c
    LEFT JOIN p2p p ON p.check_id = c.id
    LEFT JOIN verter v ON v.check_id = c.id
    GROUP BY 1, 2, 3, 4
), last_task AS (
    SELECT max(title) AS title FROM tasks WHERE regexp_full_match(title, '(?is)C[0-9]+_.+')
)
SELECT o.peer, min(o.date) AS date
FROM outcome o JOIN last_task l ON o.task = l.title
WHERE coalesce(o.p_ok, false) AND (coalesce(o.v_ok, false) OR o.v_rows = 0)
GROUP BY o.peer
ORDER BY date
