WITH tiers AS (
    SELECT category, branch, aracde, partname, teamname, kpi_mon, kpi_name,
           list_position(['活动人力', '千P人力', '3千P人力', '1万P人力', '2万P人力', '3万P人力',
                          '5万P人力', '10万P人力'], kpi_name) AS step,
           sum(coalesce(this_mon, 0))::DECIMAL(28, 4) AS figure
    FROM ${stored_base_rows}
    GROUP BY ALL
)
SELECT l.category, l.branch, l.aracde, l.partname, l.teamname, l.kpi_mon,
       l.kpi_name AS lower_kpi, h.kpi_name AS higher_kpi,
       l.figure AS lower_value, h.figure AS higher_value
FROM tiers l
JOIN tiers h
  ON h.step = l.step + 1 AND h.category = l.category AND h.kpi_mon = l.kpi_mon
 AND h.branch IS NOT DISTINCT FROM l.branch AND h.aracde IS NOT DISTINCT FROM l.aracde
 AND h.partname IS NOT DISTINCT FROM l.partname AND h.teamname IS NOT DISTINCT FROM l.teamname
WHERE h.figure > l.figure
