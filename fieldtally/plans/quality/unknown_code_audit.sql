WITH coded AS (
    SELECT 'premium_entries' AS source_table, branch, aracde, agntnum, partnum, teamnum
    FROM premium_entries
    UNION ALL SELECT 'agents', branch, aracde, agntnum, partnum, teamnum FROM agents
), used AS (
    SELECT * FROM coded
    UNPIVOT INCLUDE NULLS (code FOR source_column IN (branch, aracde, agntnum, partnum, teamnum))
    UNION ALL
    SELECT * FROM (SELECT 'agent_history', branch, aracde, agntnum FROM agent_history)
    UNPIVOT INCLUDE NULLS (code FOR source_column IN (branch, aracde, agntnum))
)
SELECT source_table, source_column, code, count(*) AS n_rows
FROM used
WHERE code IS NULL
   OR CASE source_column WHEN 'branch' THEN code NOT IN (SELECT branch FROM branches)
                         WHEN 'aracde' THEN code NOT IN (SELECT aracde FROM areas)
                         ELSE code NOT IN (SELECT agntnum FROM agents) END
GROUP BY ALL
