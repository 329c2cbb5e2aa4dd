WITH agent_totals AS (
    SELECT {channel: channel, branch: branch, aracde: aracde, partnum: partnum, teamnum: teamnum}
               AS team,
           sale_day // 100 AS mon, agntnum, sum(gmbf) AS gross, sum(coalesce(bzbf, 0)) AS standard
    FROM premium_entries
    WHERE channel IN ('YX', 'SZ') AND sale_day // 10000 BETWEEN 2014 AND 2016
      AND sale_day // 100 % 100 BETWEEN 1 AND 12 AND sale_day % 100 BETWEEN 1 AND 31
    GROUP BY ALL
), teams AS (
    SELECT team, mon, sum(gross) FILTER (abs(standard) <= 10000000) AS gmbf,
           sum(standard) FILTER (abs(standard) <= 10000000) AS bzbf
    FROM agent_totals GROUP BY ALL
)
SELECT unnest(coalesce(t.team, l.team)), coalesce(t.mon, l.mon + 100) AS kpi_mon,
       coalesce(t.gmbf, 0)::DECIMAL(28, 4) AS gmbf_this,
       coalesce(l.gmbf, 0)::DECIMAL(28, 4) AS gmbf_last,
       coalesce(t.bzbf, 0)::DECIMAL(28, 4) AS bzbf_this,
       coalesce(l.bzbf, 0)::DECIMAL(28, 4) AS bzbf_last,
       CASE WHEN l.mon IS NULL THEN 'this_only' WHEN t.mon IS NULL THEN 'last_only' ELSE 'both' END
           AS presence
FROM teams t FULL JOIN teams l ON t.team IS NOT DISTINCT FROM l.team AND t.mon = l.mon + 100
WHERE coalesce(t.mon, l.mon + 100) BETWEEN 201501 AND 201612
