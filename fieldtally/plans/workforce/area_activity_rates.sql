WITH totals AS (
    SELECT channel, branch, aracde, mon, agntnum, sum(bzbf) AS premium
    FROM ${reported_entries} GROUP BY ALL
), sales AS (
    SELECT channel, branch, aracde, mon, count(*) FILTER (premium BETWEEN 0 AND 10000000) AS active,
           sum(premium) FILTER (abs(premium) <= 10000000) AS bzbf
    FROM totals GROUP BY ALL
), heads AS (
    SELECT * FROM ${headcount_movement} WHERE opening > 0
), combined AS (
    SELECT coalesce(s.channel, h.channel) AS channel, coalesce(s.branch, h.branch) AS branch,
           coalesce(s.aracde, h.aracde) AS aracde, coalesce(s.mon, h.mon) AS mon,
           coalesce(opening, 0) AS opening, coalesce(active, 0) AS active,
           coalesce(bzbf, 0)::DECIMAL(28, 4) AS bzbf
    FROM sales s
    FULL JOIN heads h
      ON s.channel = h.channel AND s.mon = h.mon
     AND s.branch IS NOT DISTINCT FROM h.branch AND s.aracde IS NOT DISTINCT FROM h.aracde
)
SELECT *, active / nullif(opening, 0) AS activity_rate,
       bzbf::DOUBLE / nullif(opening, 0) AS bzbf_per_head
FROM combined
