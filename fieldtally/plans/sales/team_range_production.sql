WITH agent_totals AS (
    SELECT channel, branch, aracde, partnum, teamnum, sum(gmbf) AS gross, sum(bzbf) AS standard,
           standard BETWEEN 100000 AND 10000000 AS qualifies
    FROM premium_entries
    WHERE channel IN ('YX', 'SZ') AND sale_day BETWEEN 20150101 AND 20161202
    GROUP BY channel, branch, aracde, partnum, teamnum, agntnum
)
SELECT channel, branch, aracde, partnum, teamnum,
       coalesce(sum(gross) FILTER (qualifies), 0)::DECIMAL(28, 4) AS gmbf_range,
       coalesce(sum(standard) FILTER (qualifies), 0)::DECIMAL(28, 4) AS bzbf_range,
       count(*) FILTER (qualifies) AS rl_range
FROM agent_totals
GROUP BY ALL
