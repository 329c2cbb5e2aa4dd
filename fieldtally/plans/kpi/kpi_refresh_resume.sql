WITH run AS (SELECT TIMESTAMP '2016-12-02 10:00:00' AS run_time),
slices AS (
    SELECT * FROM ${planned_slices}
    EXCEPT
    SELECT category, kpi_name, kpi_mon FROM ${stored_base_rows}
    GROUP BY category, kpi_name, kpi_mon
    HAVING bool_and(processing_time >= TIMESTAMP '2016-12-02 06:00:00')
)
SELECT * FROM ${refreshed_kpi_table}
