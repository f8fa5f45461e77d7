-- Passed C1_shell_basics and C2_string_library, never passed C3_text_filter.
WITH passed AS (
    SELECT DISTINCT c.peer, c.task
    FROM (SELECT DISTINCT * FROM checks) c
    WHERE EXISTS (SELECT 1 FROM p2p p WHERE p.check_id = c.id AND p.state = 'Success')
      AND (EXISTS (SELECT 1 FROM verter v WHERE v.check_id = c.id AND v.state = 'Success')
           OR NOT EXISTS (SELECT 1 FROM verter v WHERE v.check_id = c.id))
)
SELECT peer FROM passed WHERE task = 'C1_shell_basics'
INTERSECT SELECT peer FROM passed WHERE task = 'C2_string_library'
EXCEPT SELECT peer FROM passed WHERE task = 'C3_text_filter'
