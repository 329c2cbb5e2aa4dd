WITH sums AS (
    SELECT category, branch, kpi_name, kpi_mon,
           sum(coalesce(this_mon, 0))::DECIMAL(28, 4) AS this_sum,
           sum(coalesce(last_mon, 0))::DECIMAL(28, 4) AS last_sum
    FROM ${stored_base_rows} WHERE kpi_mon BETWEEN 100000 AND 999999
    GROUP BY ALL
), slices AS (
    SELECT category, kpi_name, kpi_mon FROM sums
    INTERSECT
    SELECT category, kpi_name, kpi_mon + 100 FROM sums
), compared AS (
    SELECT coalesce(n.category, o.category) AS category, coalesce(n.branch, o.branch) AS branch,
           coalesce(n.kpi_name, o.kpi_name) AS kpi_name,
           coalesce(n.kpi_mon, o.kpi_mon + 100) AS kpi_mon,
           coalesce(o.this_sum, 0) AS published, coalesce(n.last_sum, 0) AS quoted
    FROM sums n
    FULL JOIN sums o
      ON o.category = n.category AND o.branch IS NOT DISTINCT FROM n.branch
     AND o.kpi_name = n.kpi_name AND o.kpi_mon = n.kpi_mon - 100
)
SELECT *, (quoted - published)::DECIMAL(28, 4) AS drift
FROM compared SEMI JOIN slices USING (category, kpi_name, kpi_mon)
WHERE published != quoted
