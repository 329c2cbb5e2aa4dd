WITH grades AS (
    SELECT agntnum, mon, min(agtype) AS agtype FROM agent_history
    WHERE agtype IS NOT NULL GROUP BY ALL
)
SELECT e.branch, e.mon, g.agtype, count(*) AS entries, count(DISTINCT e.agntnum) AS sellers,
       sum(bzbf)::DECIMAL(28, 4) AS bzbf
FROM ${reported_entries} e ASOF LEFT JOIN grades g ON e.agntnum = g.agntnum AND e.mon >= g.mon
GROUP BY ALL
