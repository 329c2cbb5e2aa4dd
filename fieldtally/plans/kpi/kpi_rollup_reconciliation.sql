WITH old_rows AS (
    SELECT * FROM kpi_store WHERE series != '营业组' OR category = '个险' OR branch = '合计'
), new_rows AS (
    SELECT * FROM ${kpi_derived_rebuild}
    WHERE series != '营业组' OR category = '个险' OR branch = '合计'
)
SELECT category, series, kpi_name, kpi_mon,
       count(*) FILTER (agrees) AS matching, count(*) FILTER (NOT agrees) AS differing,
       count(*) FILTER (old_this IS NULL) AS missing, count(*) FILTER (new_this IS NULL) AS orphaned
FROM ${compared_cells}
GROUP BY ALL
