WITH run AS (SELECT TIMESTAMP '2016-12-02 10:00:00' AS run_time),
slices AS ${planned_slices}
SELECT * FROM ${refreshed_kpi_table}
