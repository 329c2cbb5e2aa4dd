SELECT * REPLACE (coalesce(gmbf, 0) AS gmbf, coalesce(bzbf, 0) AS bzbf)
FROM premium_entries
JOIN ${reported_months} ON sale_day BETWEEN mon * 100 + 1 AND mon * 100 + 31
WHERE channel IN ('YX', 'SZ')
