WITH run AS (SELECT TIMESTAMP '2016-12-02 20:00:00' AS run_time),
slices AS (SELECT * FROM ${planned_slices} WHERE kpi_mon = 201611)
SELECT * FROM ${refreshed_kpi_table}
