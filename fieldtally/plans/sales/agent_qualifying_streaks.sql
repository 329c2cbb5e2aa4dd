WITH qualifying AS (
    SELECT agntnum, mon, month_no, sum(bzbf) AS premium
    FROM ${reported_entries} WHERE agntnum IS NOT NULL
    GROUP BY ALL HAVING premium BETWEEN 3000 AND 10000000
), openings AS (
    SELECT * FROM qualifying q
    ANTI JOIN qualifying p ON p.agntnum = q.agntnum AND p.month_no = q.month_no - 1
)
SELECT q.agntnum, o.mon AS first_mon, max(q.mon) AS final_mon, count(*)::INT AS months,
       sum(q.premium)::DECIMAL(28, 4) AS bzbf
FROM qualifying q ASOF JOIN openings o ON q.agntnum = o.agntnum AND q.mon >= o.mon
GROUP BY ALL
