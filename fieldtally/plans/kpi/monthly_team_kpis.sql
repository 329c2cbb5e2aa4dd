WITH coded AS (
    SELECT * FROM ${team_production_yoy} UNION ALL SELECT * FROM ${opening_headcount_yoy}
),
wanted (kpi_mon) AS (SELECT * FROM generate_series(201601, 201612))
SELECT *, TIMESTAMP '2016-12-02 10:00:00' AS processing_time FROM ${named_team_rows}
UNION ALL
SELECT * FROM ${named_supervisor_rows}
