-- Supervisors for each `kpi_mon` of the caller's `wanted`.
SELECT branch, aracde, partname, teamname, '主管人力' AS kpi_name, kpi_mon::INT AS kpi_mon,
       (count(agntnum) FILTER (mon = kpi_mon))::DECIMAL(28, 4) AS this_mon,
       (count(agntnum) FILTER (mon = kpi_mon - 100))::DECIMAL(28, 4) AS last_mon
FROM agent_history JOIN wanted ON mon IN (kpi_mon, kpi_mon - 100)
WHERE agtype IN ('AS', 'SS', 'UM', 'AD')
GROUP BY branch, aracde, partname, teamname, kpi_mon
