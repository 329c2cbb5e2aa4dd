WITH quarters AS (
    SELECT (y * 10000 + opens)::INT AS start_day, (y * 10000 + closes)::INT AS end_day
    FROM generate_series(2015, 2016) years (y),
         (VALUES (101, 331), (401, 630), (701, 930), (1001, 1231)) days (opens, closes)
)
SELECT channel, branch, aracde, partnum, teamnum, start_day, end_day, count(*) AS rl
FROM agents JOIN quarters ON hire_day <= end_day AND (leave_day IS NULL OR leave_day > start_day)
WHERE channel IN ('YX', 'SZ')
GROUP BY ALL
