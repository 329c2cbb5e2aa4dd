SELECT t.branch, t.aracde, t.partnum, t.teamnum,
       trim(b.branch_name, ' ') AS branch_name, trim(a.area_name, ' ') AS area_name,
       coalesce(trim(p.agntname, ' ') || '部', '无头部') AS partname,
       coalesce(trim(l.agntname, ' ') || '组', '无头组') AS teamname,
       count(*) AS entries
FROM premium_entries t
LEFT JOIN branches b ON b.branch = t.branch
LEFT JOIN areas a ON a.aracde = t.aracde
LEFT JOIN agents p ON p.agntnum = t.partnum
LEFT JOIN agents l ON l.agntnum = t.teamnum
GROUP BY ALL
