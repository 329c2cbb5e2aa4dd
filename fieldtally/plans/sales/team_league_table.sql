WITH teams AS (
    SELECT channel, branch, aracde, partnum, teamnum, mon, month_no,
           sum(bzbf)::DECIMAL(28, 4) AS bzbf
    FROM ${reported_entries} GROUP BY ALL
), placed AS (
    SELECT *, (rank() OVER (league ORDER BY bzbf DESC))::INT AS place,
           CASE WHEN sum(bzbf) OVER league > 0
                THEN bzbf::DOUBLE / (sum(bzbf) OVER league)::DOUBLE END AS share
    FROM teams WINDOW league AS (PARTITION BY channel, branch, mon)
)
SELECT t.* EXCLUDE (month_no), p.place AS previous_place
FROM placed t
LEFT JOIN placed p
  ON p.month_no = t.month_no - 1 AND p.channel = t.channel
 AND p.branch IS NOT DISTINCT FROM t.branch AND p.aracde IS NOT DISTINCT FROM t.aracde
 AND p.partnum IS NOT DISTINCT FROM t.partnum AND p.teamnum IS NOT DISTINCT FROM t.teamnum
