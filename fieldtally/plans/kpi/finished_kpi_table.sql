-- The base rows of the caller's `unfinished` with all that derives from them, as of its `run`.
WITH base AS (
    SELECT * REPLACE (coalesce(partname, '无头部') AS partname,
                      coalesce(teamname, '无头组') AS teamname)
    FROM unfinished
    WHERE series = '营业组' AND category != '个险' AND branch IS DISTINCT FROM '合计'
), teams AS (
    SELECT * FROM base
    UNION ALL
    SELECT category, series, '合计', '', '', '', kpi_name, kpi_mon,
           sum(this_mon), sum(last_mon), processing_time
    FROM base GROUP BY ALL
), levels AS (
    SELECT * FROM teams
    UNION ALL
    SELECT category, '营业部', branch, aracde, partname, '', kpi_name, kpi_mon,
           sum(this_mon), sum(last_mon), processing_time
    FROM teams GROUP BY ALL
    UNION ALL
    SELECT category, '支公司', branch, aracde, '', '', kpi_name, kpi_mon,
           sum(this_mon), sum(last_mon), processing_time
    FROM teams GROUP BY ALL
    UNION ALL
    SELECT category, '中支', branch, '', '', '', kpi_name, kpi_mon,
           sum(this_mon), sum(last_mon), processing_time
    FROM teams GROUP BY ALL
), categories AS (
    SELECT * FROM levels
    UNION ALL
    SELECT '个险', series, branch, aracde, partname, teamname, kpi_name, kpi_mon,
           sum(coalesce(this_mon, 0)), sum(coalesce(last_mon, 0)), run_time
    FROM levels, run GROUP BY ALL
)
SELECT * REPLACE (this_mon::DECIMAL(28, 4) AS this_mon, last_mon::DECIMAL(28, 4) AS last_mon)
FROM categories
