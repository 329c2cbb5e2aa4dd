SELECT * FROM ${team_production_yoy} WHERE kpi_name IN ('规模保费', '标准保费')
