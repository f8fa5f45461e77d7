-- Depth of every task reachable from a root.
WITH RECURSIVE depth(task, prev_count) AS (
    SELECT title, 0 FROM tasks WHERE parent_task IS NULL
    UNION ALL
    SELECT t.title, d.prev_count + 1 FROM tasks t JOIN depth d ON t.parent_task = d.task
)
SELECT task, CAST(prev_count AS INTEGER) AS prev_count FROM depth
