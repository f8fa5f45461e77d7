-- Roots when not exactly one, and tasks no root reaches.
WITH RECURSIVE reach(title) AS (
    SELECT title FROM tasks WHERE parent_task IS NULL
    UNION
    SELECT t.title FROM tasks t JOIN reach r ON t.parent_task = r.title
)
SELECT title, 'root' AS issue FROM tasks
WHERE parent_task IS NULL AND (SELECT count(*) FROM tasks WHERE parent_task IS NULL) <> 1
UNION
SELECT title, 'unreachable' FROM tasks WHERE title NOT IN (SELECT title FROM reach)
