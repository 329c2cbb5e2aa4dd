WITH totals AS (
    SELECT channel, branch, mon, agntnum, sum(bzbf)::DECIMAL(28, 4) AS bzbf
    FROM ${reported_entries} WHERE agntnum IS NOT NULL GROUP BY ALL
)
SELECT channel, branch, mon,
       (row_number() OVER (PARTITION BY channel, branch, mon ORDER BY bzbf DESC, agntnum))::INT
           AS place,
       agntnum, (SELECT trim(agntname, ' ') FROM agents a WHERE a.agntnum = t.agntnum) AS agntname,
       bzbf
FROM totals t
WHERE bzbf BETWEEN 0 AND 10000000
QUALIFY place <= 10
