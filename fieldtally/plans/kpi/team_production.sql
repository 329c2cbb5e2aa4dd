-- The ten premium and tier KPIs per team from the caller's `counted` entries. Each of those carries
-- its own period as `mon` and the period that it is reported under as `kpi_mon`.
WITH agent_totals AS (
    SELECT channel, branch, aracde, partnum, teamnum, kpi_mon, mon,
           sum(coalesce(gmbf, 0)) AS gmbf, sum(coalesce(bzbf, 0)) AS bzbf
    FROM counted
    GROUP BY channel, branch, aracde, partnum, teamnum, kpi_mon, mon, agntnum
), kpis (kpi_name, lowest) AS (
    VALUES ('规模保费', -10000000), ('标准保费', -10000000), ('活动人力', 0), ('千P人力', 1000),
           ('3千P人力', 3000), ('1万P人力', 10000), ('2万P人力', 20000), ('3万P人力', 30000),
           ('5万P人力', 50000), ('10万P人力', 100000)
), production AS (
    SELECT channel, branch, aracde, partnum, teamnum, kpi_name, kpi_mon, mon,
           sum(CASE WHEN bzbf NOT BETWEEN lowest AND 10000000 THEN 0
                    WHEN kpi_name = '规模保费' THEN gmbf
                    WHEN kpi_name = '标准保费' THEN bzbf
                    ELSE 1 END) AS figure
    FROM agent_totals, kpis
    GROUP BY ALL
),
this_year AS (SELECT * FROM production WHERE mon = kpi_mon),
last_year AS (SELECT * FROM production WHERE mon != kpi_mon)
SELECT * FROM ${paired_years}
