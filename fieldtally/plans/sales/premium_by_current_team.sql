WITH restated AS (
    SELECT e.channel, e.mon, e.gmbf, e.bzbf,
           {branch: e.branch, aracde: e.aracde, partnum: e.partnum, teamnum: e.teamnum} AS own,
           CASE WHEN a.agntnum IS NULL THEN own
                ELSE {branch: a.branch, aracde: a.aracde, partnum: a.partnum, teamnum: a.teamnum}
           END AS team
    FROM ${reported_entries} e LEFT JOIN agents a ON a.agntnum = e.agntnum
)
SELECT channel, team.branch, team.aracde, team.partnum, team.teamnum, mon, count(*) AS entries,
       count(*) FILTER (team IS DISTINCT FROM own) AS moved_entries,
       sum(gmbf)::DECIMAL(28, 4) AS gmbf, sum(bzbf)::DECIMAL(28, 4) AS bzbf
FROM restated
GROUP BY ALL
