-- Supervisors for the caller's `wanted` months in the layout of the KPI table.
SELECT '营销' AS category, '营业组' AS series,
       (SELECT trim(branch_name, ' ') FROM branches b WHERE b.branch = s.branch) AS branch,
       (SELECT trim(area_name, ' ') FROM areas a WHERE a.aracde = s.aracde) AS aracde,
       partname, teamname, kpi_name, kpi_mon, this_mon, last_mon,
       TIMESTAMP '2016-12-02 10:00:00' AS processing_time
FROM ${supervisor_counts} s
