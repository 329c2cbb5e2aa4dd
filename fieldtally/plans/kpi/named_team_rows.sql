-- The caller's `coded` team figures in the layout of the KPI table, without a processing time.
SELECT CASE c.channel WHEN 'YX' THEN '营销' ELSE '收展' END AS category,
       '营业组' AS series,
       (SELECT trim(branch_name, ' ') FROM branches b WHERE b.branch = c.branch) AS branch,
       (SELECT trim(area_name, ' ') FROM areas a WHERE a.aracde = c.aracde) AS aracde,
       (SELECT trim(agntname, ' ') || '部' FROM agents WHERE agntnum = c.partnum) AS partname,
       (SELECT trim(agntname, ' ') || '组' FROM agents WHERE agntnum = c.teamnum) AS teamname,
       kpi_name, kpi_mon, this_mon, last_mon
FROM coded c
