SELECT '个险' AS category, series, branch, aracde, partname, teamname, kpi_name, kpi_mon,
       sum(coalesce(this_mon, 0))::DECIMAL(28, 4) AS this_mon,
       sum(coalesce(last_mon, 0))::DECIMAL(28, 4) AS last_mon,
       TIMESTAMP '2016-12-02 10:00:00' AS processing_time
FROM kpi_store
WHERE kpi_store.category != '个险'
GROUP BY series, branch, aracde, partname, teamname, kpi_name, kpi_mon
