-- Percent of known peers in the four disjoint groups of blocks CPP and DO.
WITH f AS (
    SELECT p.nickname,
           EXISTS (SELECT 1 FROM checks c WHERE c.peer = p.nickname AND regexp_full_match(c.task, '(?is)CPP[0-9]+_.+')) AS b1,
           EXISTS (SELECT 1 FROM checks c WHERE c.peer = p.nickname AND regexp_full_match(c.task, '(?is)DO[0-9]+_.+')) AS b2
    FROM (SELECT DISTINCT nickname FROM peers) p
)
SELECT CAST(round(100.0 * count(*) FILTER (WHERE b1 AND NOT b2) / count(*), 2) AS DECIMAL(5, 2)) AS only_block1,
       CAST(round(100.0 * count(*) FILTER (WHERE b2 AND NOT b1) / count(*), 2) AS DECIMAL(5, 2)) AS only_block2,
       CAST(round(100.0 * count(*) FILTER (WHERE b1 AND b2) / count(*), 2) AS DECIMAL(5, 2)) AS both_blocks,
       CAST(round(100.0 * count(*) FILTER (WHERE NOT b1 AND NOT b2) / count(*), 2) AS DECIMAL(5, 2)) AS neither_block
FROM f
