SELECT category, series, '合计' AS branch, '' AS aracde, '' AS partname, '' AS teamname,
       kpi_name, kpi_mon, sum(this_mon)::DECIMAL(28, 4) AS this_mon,
       sum(last_mon)::DECIMAL(28, 4) AS last_mon, processing_time
FROM ${stored_base_rows}
GROUP BY category, series, kpi_name, kpi_mon, processing_time
