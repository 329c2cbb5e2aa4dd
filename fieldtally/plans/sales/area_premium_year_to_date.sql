WITH sold AS (
    SELECT channel, branch, aracde, mon AS sold_in, sum(bzbf) AS bzbf
    FROM ${reported_entries} GROUP BY ALL
), sums AS (
    SELECT channel, branch, aracde, mon,
           coalesce(sum(bzbf) FILTER (sold_in = mon), 0)::DECIMAL(28, 4) AS month_bzbf,
           coalesce(sum(bzbf) FILTER (sold_in BETWEEN 201601 AND mon), 0)::DECIMAL(28, 4)
               AS ytd_this,
           coalesce(sum(bzbf) FILTER (sold_in BETWEEN 201501 AND mon - 100), 0)::DECIMAL(28, 4)
               AS ytd_last
    FROM sold, ${reported_months} WHERE mon > 201600
    GROUP BY ALL
)
SELECT *, CASE WHEN ytd_last > 0 THEN (ytd_this - ytd_last)::DOUBLE / ytd_last::DOUBLE END AS growth
FROM sums
