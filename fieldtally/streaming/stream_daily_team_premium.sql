SELECT channel, branch, aracde, partnum, teamnum, sale_day, count(*) AS entries,
       sum(coalesce(gmbf, 0))::DECIMAL(28, 4) AS gmbf,
       sum(coalesce(bzbf, 0))::DECIMAL(28, 4) AS bzbf, max(posted_at) AS last_posted
FROM (SELECT DISTINCT * FROM premium_entries)
WHERE channel IN ('YX', 'SZ') AND sale_day IS NOT NULL
GROUP BY ALL
