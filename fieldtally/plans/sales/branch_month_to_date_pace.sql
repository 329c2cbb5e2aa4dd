WITH agent_sums AS (
    SELECT channel, branch, aracde, partnum, teamnum, agntnum,
           sum(bzbf) FILTER (sale_day BETWEEN 20161201 AND 20161202) AS days_this,
           sum(bzbf) FILTER (sale_day BETWEEN 20151201 AND 20151202) AS days_last,
           sum(bzbf) FILTER (mon = 201512) AS all_last
    FROM ${reported_entries} WHERE mon IN (201512, 201612)
    GROUP BY ALL
), sums AS (
    SELECT channel, branch,
           coalesce(sum(days_this) FILTER (abs(days_this) <= 10000000), 0)::DECIMAL(28, 4)
               AS so_far_this,
           coalesce(sum(days_last) FILTER (abs(days_last) <= 10000000), 0)::DECIMAL(28, 4)
               AS so_far_last,
           coalesce(sum(all_last) FILTER (abs(all_last) <= 10000000), 0)::DECIMAL(28, 4)
               AS month_last
    FROM agent_sums
    GROUP BY ALL
)
SELECT channel, branch, 201612 AS mon, so_far_this, so_far_last, month_last,
       CASE WHEN so_far_last > 0 THEN (so_far_this - so_far_last)::DOUBLE / so_far_last::DOUBLE END
           AS growth,
       CASE WHEN so_far_last > 0
            THEN so_far_this::DOUBLE * month_last::DOUBLE / so_far_last::DOUBLE END AS projected
FROM sums
