SELECT * REPLACE (coalesce(partname, '无头部') AS partname, coalesce(teamname, '无头组') AS teamname)
FROM kpi_store WHERE series = '营业组'
UNION ALL
SELECT * FROM kpi_store WHERE series != '营业组'
