WITH fresh AS (
    SELECT mon, a.agntnum, a.agtype, a.branch, a.aracde,
           trim(p.agntname, ' ') || '部' AS partname, trim(t.agntname, ' ') || '组' AS teamname
    FROM agents a
    JOIN (VALUES (201612), (201701)) months (mon)
      ON a.hire_day <= mon * 100 + 1 AND (a.leave_day IS NULL OR a.leave_day > mon * 100 + 1)
    LEFT JOIN agents p ON p.agntnum = a.partnum
    LEFT JOIN agents t ON t.agntnum = a.teamnum
)
SELECT * FROM fresh
UNION ALL
SELECT * FROM agent_history ANTI JOIN fresh USING (mon, agntnum)
