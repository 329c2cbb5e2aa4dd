WITH totals AS (
    SELECT channel, branch, mon, sum(bzbf) AS premium
    FROM ${reported_entries}
    GROUP BY channel, branch, aracde, partnum, teamnum, agntnum, mon
)
SELECT channel, branch, mon, tier, count(*) FILTER (premium BETWEEN tier AND 10000000) AS n_agents
FROM totals, ${tier_floors}
GROUP BY ALL
