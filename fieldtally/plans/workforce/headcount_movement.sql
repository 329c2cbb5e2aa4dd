WITH service AS (
    SELECT channel, branch, aracde, mon,
           hire_day <= mon * 100 + 1 AND coalesce(leave_day > mon * 100 + 1, true) AS opens,
           hire_day <= next_mon * 100 + 1 AND coalesce(leave_day > next_mon * 100 + 1, true)
               AS closes
    FROM agents, ${reported_months} WHERE channel IN ('YX', 'SZ') AND hire_day IS NOT NULL
)
SELECT channel, branch, aracde, mon, count(*) FILTER (opens) AS opening,
       count(*) FILTER (closes AND NOT opens) AS joined,
       count(*) FILTER (opens AND NOT closes) AS departed, count(*) FILTER (closes) AS closing
FROM service
GROUP BY ALL HAVING opening > 0 OR closing > 0
