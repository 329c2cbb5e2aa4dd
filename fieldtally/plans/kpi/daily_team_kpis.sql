WITH counted AS (
    SELECT *, sale_day AS mon, 20161202 AS kpi_mon FROM premium_entries
    WHERE channel IN ('YX', 'SZ') AND sale_day IN (20161202, 20151202)
),
coded AS ${team_production}
SELECT *, TIMESTAMP '2016-12-02 10:00:00' AS processing_time FROM ${named_team_rows}
