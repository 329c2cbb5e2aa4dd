WITH running AS (
    SELECT agntnum, mon, entry_id, sale_day,
           sum(bzbf) OVER (PARTITION BY agntnum, mon ORDER BY sale_day, entry_id) AS so_far,
           sum(bzbf) OVER (PARTITION BY agntnum, mon) AS in_the_end
    FROM ${reported_entries} WHERE agntnum IS NOT NULL
)
SELECT agntnum, mon, tier, entry_id, sale_day, in_the_end >= tier AS kept
FROM running JOIN ${tier_floors} ON so_far >= tier AND tier > 0
QUALIFY row_number() OVER (PARTITION BY agntnum, mon, tier ORDER BY sale_day, entry_id) = 1
