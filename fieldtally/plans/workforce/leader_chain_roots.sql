SELECT agntnum, max(reached) FILTER (at_top) AS top_leader, max(steps) FILTER (at_top) AS depth,
       NOT bool_or(at_top) AS loops
FROM ${reporting_paths}
GROUP BY agntnum
