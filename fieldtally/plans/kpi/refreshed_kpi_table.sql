-- The stored table after the caller's monthly `slices` and the day are recomputed in its `run`.
WITH recomputed AS (
    SELECT * FROM ${monthly_team_kpis} SEMI JOIN slices USING (category, kpi_name, kpi_mon)
    UNION ALL
    SELECT * FROM ${daily_team_kpis}
), unfinished AS (
    SELECT * FROM kpi_store ANTI JOIN slices USING (category, kpi_name, kpi_mon)
    WHERE kpi_mon NOT BETWEEN 10000000 AND 99999999
    UNION ALL
    SELECT recomputed.* REPLACE (run_time AS processing_time) FROM recomputed, run
)
SELECT * FROM ${finished_kpi_table}
