WITH months AS ${reported_months},
serving AS (
    SELECT mon, agntnum, true AS serves
    FROM agents
    JOIN months ON hire_day <= mon * 100 + 1 AND (leave_day IS NULL OR leave_day > mon * 100 + 1)
), listed AS (
    SELECT mon, agntnum, count(*) AS listings
    FROM agent_history SEMI JOIN months USING (mon) WHERE agntnum IS NOT NULL
    GROUP BY ALL
)
SELECT mon, count(listings) FILTER (serves) AS in_both,
       count(*) FILTER (listings IS NULL) AS roster_only,
       count(*) FILTER (serves IS NULL) AS snapshot_only,
       coalesce(sum(listings - 1), 0)::BIGINT AS surplus_rows
FROM serving FULL JOIN listed USING (mon, agntnum)
GROUP BY mon
