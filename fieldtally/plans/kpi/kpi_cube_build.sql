WITH run AS (SELECT TIMESTAMP '2016-12-02 10:00:00' AS run_time),
unfinished AS (SELECT * FROM ${monthly_team_kpis} UNION ALL SELECT * FROM ${daily_team_kpis})
SELECT * FROM ${finished_kpi_table}
