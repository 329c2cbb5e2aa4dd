WITH wanted (kpi_mon) AS (VALUES (201412), (201512), (201612))
SELECT * FROM kpi_store
WHERE NOT (category = '营销' AND series = '营业组' AND kpi_name = '主管人力'
           AND kpi_mon IN (SELECT kpi_mon FROM wanted))
UNION ALL
SELECT * FROM ${named_supervisor_rows}
