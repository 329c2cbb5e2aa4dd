WITH policies AS (
    SELECT first(agntnum ORDER BY posted_at, entry_id) FILTER (gmbf > 0) AS seller,
           sum(greatest(gmbf, 0)) AS sold, sum(greatest(-gmbf, 0)) AS undone
    FROM (SELECT DISTINCT * FROM premium_entries)
    WHERE policy_no IS NOT NULL AND gmbf IS NOT NULL
    GROUP BY policy_no HAVING sold > 0
)
SELECT seller AS agntnum, count(*) AS policies,
       count(*) FILTER (undone >= sold) AS fully_reversed,
       count(*) FILTER (undone > 0 AND undone < sold) AS partly_reversed,
       sum(sold)::DECIMAL(28, 4) AS written, sum(undone)::DECIMAL(28, 4) AS reversed,
       sum(undone)::DOUBLE / sum(sold)::DOUBLE AS reversal_rate
FROM policies
GROUP BY seller
