WITH teams AS (
    SELECT * REPLACE (coalesce(partname, '无头部') AS partname, '' AS teamname)
    FROM kpi_store WHERE series = '营业组' AND category != '个险'
), relabelled AS (
    SELECT * REPLACE ('营业部' AS series) FROM teams
    UNION ALL SELECT * REPLACE ('支公司' AS series, '' AS partname) FROM teams
    UNION ALL SELECT * REPLACE ('中支' AS series, '' AS aracde, '' AS partname) FROM teams
)
SELECT category, series, branch, aracde, partname, teamname, kpi_name, kpi_mon,
       sum(this_mon)::DECIMAL(28, 4) AS this_mon, sum(last_mon)::DECIMAL(28, 4) AS last_mon,
       processing_time
FROM relabelled
GROUP BY ALL
