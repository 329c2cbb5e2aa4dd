WITH totals AS (
    SELECT agntnum, mon, next_mon, sum(bzbf) AS premium
    FROM ${reported_entries} WHERE agntnum IS NOT NULL GROUP BY ALL
), tiers AS (
    SELECT *, (SELECT coalesce(max(tier), -1) FROM ${tier_floors}
               WHERE premium BETWEEN tier AND 10000000) AS reached
    FROM totals
)
SELECT coalesce(t.mon, f.next_mon)::INT AS mon, coalesce(f.reached, -2) AS from_tier,
       coalesce(t.reached, -2) AS to_tier, count(*) AS n_agents
FROM tiers f FULL JOIN tiers t ON t.agntnum = f.agntnum AND t.mon = f.next_mon
WHERE coalesce(t.mon, f.next_mon) BETWEEN 201502 AND 201612
GROUP BY ALL
