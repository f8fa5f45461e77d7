-- One row of flags per peer: known, and started CPP or DO.
WITH flags AS (
    SELECT peer, bool_or(known) AS known, bool_or(cpp) AS cpp, bool_or(dev) AS dev
    FROM (
        SELECT nickname AS peer, true AS known, false AS cpp, false AS dev FROM peers
        UNION ALL
        SELECT peer, false, coalesce(regexp_full_match(task, '(?is)CPP[0-9]+_.+'), false),
               coalesce(regexp_full_match(task, '(?is)DO[0-9]+_.+'), false)
        FROM checks
    )
    GROUP BY peer
)
SELECT count(*) FILTER (cpp) AS started_block1, count(*) FILTER (dev) AS started_block2,
       count(*) FILTER (cpp AND dev) AS started_both,
       count(*) FILTER (known AND NOT cpp AND NOT dev) AS started_neither
FROM flags
