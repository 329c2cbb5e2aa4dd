WITH counted AS (SELECT *, 201600 + mon % 100 AS kpi_mon FROM ${reported_entries})
SELECT * FROM ${team_production}
