WITH judged AS (
    SELECT *, posted_at >= make_date(next_mon // 100, next_mon % 100, 3) AS late,
           late AND year(posted_at) > mon // 100 AS missed
    FROM ${reported_entries}
)
SELECT channel, branch, mon, count(*) AS entries, sum(bzbf)::DECIMAL(28, 4) AS bzbf,
       count(*) FILTER (late) AS late_entries,
       coalesce(sum(bzbf) FILTER (late), 0)::DECIMAL(28, 4) AS late_bzbf,
       count(*) FILTER (missed) AS missed_entries,
       coalesce(sum(bzbf) FILTER (missed), 0)::DECIMAL(28, 4) AS missed_bzbf
FROM judged
GROUP BY ALL
