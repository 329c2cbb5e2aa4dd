-- The caller's `this_year` and `last_year` side by side. A null code matches nothing.
SELECT channel, branch, aracde, partnum, teamnum, kpi_name, kpi_mon::INT AS kpi_mon,
       coalesce(this_year.figure, 0)::DECIMAL(28, 4) AS this_mon,
       coalesce(last_year.figure, 0)::DECIMAL(28, 4) AS last_mon
FROM this_year
FULL JOIN last_year USING (channel, branch, aracde, partnum, teamnum, kpi_name, kpi_mon)
