WITH agents_by_year AS (
    SELECT channel, branch, 201600 + mon % 100 AS report_mon, agntnum,
           sum(bzbf) FILTER (mon > 201600) AS later, sum(bzbf) FILTER (mon < 201600) AS earlier
    FROM ${reported_entries} GROUP BY ALL
)
SELECT channel, branch, report_mon AS mon,
       coalesce(sum(earlier), 0)::DECIMAL(28, 4) AS bzbf_last,
       coalesce(sum(later) FILTER (earlier IS NULL), 0)::DECIMAL(28, 4) AS started,
       coalesce(sum(-earlier) FILTER (later IS NULL), 0)::DECIMAL(28, 4) AS stopped,
       coalesce(sum(later - earlier) FILTER (later > earlier), 0)::DECIMAL(28, 4) AS grown,
       coalesce(sum(later - earlier) FILTER (later < earlier), 0)::DECIMAL(28, 4) AS shrunk,
       coalesce(sum(later), 0)::DECIMAL(28, 4) AS bzbf_this
FROM agents_by_year
GROUP BY ALL
