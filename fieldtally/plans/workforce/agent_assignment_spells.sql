WITH monthly AS (
    SELECT *, mon // 100 * 12 + mon % 100 AS month_no,
           [agtype, branch, aracde, partname, teamname] AS assignment
    FROM agent_history
    WHERE agntnum IS NOT NULL AND mon BETWEEN 100000 AND 999999 AND mon % 100 BETWEEN 1 AND 12
    QUALIFY row_number() OVER (
        PARTITION BY agntnum, mon
        ORDER BY agtype NULLS LAST, branch NULLS LAST, aracde NULLS LAST, partname NULLS LAST,
                 teamname NULLS LAST) = 1
), openings AS (
    SELECT * FROM monthly m
    ANTI JOIN monthly p
      ON p.agntnum = m.agntnum AND p.month_no = m.month_no - 1
     AND p.assignment IS NOT DISTINCT FROM m.assignment
)
SELECT m.agntnum, o.mon AS first_mon, max(m.mon) AS final_mon, count(*)::INT AS months,
       m.agtype, m.branch, m.aracde, m.partname, m.teamname,
       bool_or(m.mon = (SELECT max(mon) FROM monthly)) AS is_current
FROM monthly m ASOF JOIN openings o ON m.agntnum = o.agntnum AND m.mon >= o.mon
GROUP BY ALL
