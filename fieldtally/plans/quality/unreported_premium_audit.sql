WITH dated AS (
    SELECT *,
           sum(coalesce(bzbf, 0)) OVER (
               PARTITION BY channel, branch, aracde, partnum, teamnum, agntnum, mon) AS agent_total
    FROM premium_entries
    LEFT JOIN ${reported_months} ON sale_day BETWEEN mon * 100 + 1 AND mon * 100 + 31
)
SELECT branch,
       CASE WHEN coalesce(channel, '') NOT IN ('YX', 'SZ') THEN 'other_channel'
            WHEN sale_day IS NULL THEN 'no_day'
            WHEN mon IS NULL THEN 'outside_months'
            WHEN abs(agent_total) > 10000000 THEN 'beyond_limit'
            ELSE 'reported' END AS outcome,
       count(*) AS entries, sum(coalesce(gmbf, 0))::DECIMAL(28, 4) AS gmbf,
       sum(coalesce(bzbf, 0))::DECIMAL(28, 4) AS bzbf
FROM dated
GROUP BY ALL
