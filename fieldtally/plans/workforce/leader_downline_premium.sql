SELECT reached AS leader, count(*) AS downline, count(*) FILTER (steps = 1) AS direct,
       count(*) FILTER (leave_day IS NULL) AS serving, max(steps) AS levels,
       coalesce(sum(premium), 0)::DECIMAL(28, 4) AS bzbf
FROM ${reporting_paths}
JOIN agents USING (agntnum)
LEFT JOIN (SELECT agntnum, sum(bzbf) AS premium FROM premium_entries GROUP BY ALL) USING (agntnum)
WHERE steps > 0
GROUP BY reached
