WITH wanted (kpi_mon) AS (SELECT * FROM generate_series(201601, 201612))
SELECT * FROM ${supervisor_counts}
