SELECT kpi_mon, count(*) AS rows_before, count(*) FILTER (stays) AS rows_after,
       coalesce(sum(this_mon) FILTER (stays), 0)::DECIMAL(28, 4) AS this_after,
       coalesce(sum(last_mon) FILTER (stays), 0)::DECIMAL(28, 4) AS last_after
FROM (SELECT *, kpi_mon NOT BETWEEN 10000000 AND 99999999 AS stays FROM kpi_store)
GROUP BY kpi_mon
