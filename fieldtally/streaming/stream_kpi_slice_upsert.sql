-- Every entry gives its team a row, so the touched slices are exactly those that have rows.
WITH fresh AS (SELECT * FROM ${monthly_team_kpis} WHERE kpi_name IN ('规模保费', '标准保费'))
SELECT * FROM fresh
UNION ALL
SELECT * FROM ${stored_base_rows} ANTI JOIN fresh USING (category, kpi_name, kpi_mon)
