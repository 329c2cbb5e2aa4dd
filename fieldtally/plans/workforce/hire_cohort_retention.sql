WITH months AS ${reported_months},
sales AS (
    SELECT agntnum, mon, sum(coalesce(bzbf, 0)) AS premium
    FROM premium_entries JOIN months ON sale_day BETWEEN mon * 100 + 1 AND mon * 100 + 31
    GROUP BY ALL
)
SELECT a.channel, h.mon AS hire_mon, m.mon, (m.month_no - h.month_no)::INT AS age,
       count(*) AS hired,
       count(*) FILTER (leave_day IS NULL OR leave_day > m.mon * 100 + 31) AS retained,
       count(s.agntnum) AS sellers, coalesce(sum(premium), 0)::DECIMAL(28, 4) AS bzbf
FROM agents a
JOIN months h ON hire_day BETWEEN h.mon * 100 + 1 AND h.mon * 100 + 31
JOIN months m ON m.mon >= h.mon
LEFT JOIN sales s ON s.agntnum = a.agntnum AND s.mon = m.mon
WHERE a.channel IN ('YX', 'SZ')
GROUP BY ALL
