WITH named AS (
    SELECT n.*, e.gmbf
    FROM premium_entries e
    JOIN ${team_display_names} n
      ON n.branch IS NOT DISTINCT FROM e.branch AND n.aracde IS NOT DISTINCT FROM e.aracde
     AND n.partnum IS NOT DISTINCT FROM e.partnum AND n.teamnum IS NOT DISTINCT FROM e.teamnum
), all_units AS (
    SELECT '营业部' AS series, branch_name, area_name, partname, '' AS teamname, sum(gmbf) AS gross
    FROM named GROUP BY branch, aracde, partnum, branch_name, area_name, partname
    UNION ALL
    SELECT '营业组', branch_name, area_name, partname, teamname, sum(gmbf)
    FROM named GROUP BY branch, aracde, partnum, teamnum, branch_name, area_name, partname, teamname
)
SELECT series, branch_name, area_name, partname, teamname, count(*) AS units,
       coalesce(sum(gross), 0)::DECIMAL(28, 4) AS gmbf
FROM all_units
GROUP BY ALL HAVING count(*) >= 2
