WITH run AS (SELECT TIMESTAMP '2016-12-02 10:00:00' AS run_time),
months AS (SELECT DISTINCT kpi_mon FROM kpi_store WHERE kpi_mon BETWEEN 100000 AND 999999),
sides AS (
    SELECT kpi_mon, kpi_mon AS mon FROM months UNION ALL SELECT kpi_mon, kpi_mon - 100 FROM months
), counted AS (
    SELECT * FROM premium_entries JOIN sides ON sale_day BETWEEN mon * 100 + 1 AND mon * 100 + 31
    WHERE channel IN ('YX', 'SZ')
    QUALIFY max(posted_at) OVER (PARTITION BY channel, kpi_mon) >= TIMESTAMP '2016-12-01 10:00:00'
),
coded AS ${team_production},
fresh AS (SELECT * FROM ${named_team_rows}, run),
unfinished AS (
    SELECT * FROM kpi_store ANTI JOIN fresh USING (category, kpi_name, kpi_mon)
    WHERE kpi_mon IN (SELECT kpi_mon FROM fresh)
    UNION ALL
    SELECT * FROM fresh
)
SELECT * FROM ${finished_kpi_table}
UNION ALL
SELECT * FROM kpi_store ANTI JOIN fresh USING (kpi_mon)
