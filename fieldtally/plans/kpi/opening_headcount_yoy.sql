WITH headcount AS (
    SELECT channel, branch, aracde, partnum, teamnum, '月初人力' AS kpi_name, mon,
           count(*) AS figure
    FROM agents
    JOIN ${reported_months}
      ON hire_day <= mon * 100 + 1 AND (leave_day IS NULL OR leave_day > mon * 100 + 1)
    WHERE channel IN ('YX', 'SZ')
    GROUP BY ALL
),
this_year AS (SELECT *, mon AS kpi_mon FROM headcount WHERE mon > 201600),
last_year AS (SELECT *, mon + 100 AS kpi_mon FROM headcount WHERE mon < 201600)
SELECT * FROM ${paired_years}
