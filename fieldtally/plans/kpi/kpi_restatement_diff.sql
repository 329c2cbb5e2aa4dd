WITH old_rows AS (
    SELECT * REPLACE (coalesce(partname, '无头部') AS partname,
                      coalesce(teamname, '无头组') AS teamname)
    FROM ${stored_base_rows} WHERE kpi_mon BETWEEN 201601 AND 201612
), new_rows AS (
    SELECT * REPLACE (coalesce(partname, '无头部') AS partname,
                      coalesce(teamname, '无头组') AS teamname)
    FROM ${monthly_team_kpis}
)
SELECT category, branch, kpi_name, kpi_mon,
       count(*) FILTER (old_this IS NULL) AS added, count(*) FILTER (new_this IS NULL) AS removed,
       count(*) FILTER (NOT agrees) AS changed, count(*) FILTER (agrees) AS unchanged,
       sum(coalesce(new_this, 0) - coalesce(old_this, 0))::DECIMAL(28, 4) AS this_delta
FROM ${compared_cells}
GROUP BY ALL
