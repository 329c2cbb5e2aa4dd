WITH totals AS (
    SELECT channel, agntnum, mon, count(*) AS entries,
           sum(gmbf)::DECIMAL(28, 4) AS gmbf, sum(bzbf)::DECIMAL(28, 4) AS bzbf
    FROM ${reported_entries} GROUP BY ALL
)
SELECT t.channel, t.agntnum, mon, trim(agntname, ' ') AS agntname, entries, gmbf, bzbf,
       (SELECT max(tier) FROM ${tier_floors} WHERE bzbf BETWEEN tier AND 10000000) AS tier
FROM totals t LEFT JOIN agents a ON a.agntnum = t.agntnum
