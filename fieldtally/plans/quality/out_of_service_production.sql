SELECT e.agntnum,
       CASE WHEN a.agntnum IS NULL THEN 'not_on_roster'
            WHEN hire_day IS NULL THEN 'no_hire_day'
            WHEN sale_day < hire_day THEN 'before_hire'
            WHEN sale_day >= leave_day THEN 'after_leave' END AS reason,
       count(*) AS entries, sum(e.gmbf)::DECIMAL(28, 4) AS gmbf,
       min(sale_day) AS first_day, max(sale_day) AS last_day
FROM premium_entries e LEFT JOIN agents a ON a.agntnum = e.agntnum
WHERE e.agntnum IS NOT NULL AND sale_day IS NOT NULL AND e.gmbf > 0 AND reason IS NOT NULL
GROUP BY ALL
