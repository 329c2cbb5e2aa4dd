WITH judged AS (
    SELECT entry_id, sale_day,
           CASE WHEN sale_day BETWEEN 10000000 AND 99999999
                THEN try_strptime(sale_day::VARCHAR, '%Y%m%d')::DATE END AS sale_date,
           CASE WHEN sale_date IS NULL THEN 'bad_day'
                WHEN sale_date > posted_at::DATE THEN 'future_day'
                WHEN coalesce(channel, '') NOT IN ('YX', 'SZ') THEN 'other_channel'
                WHEN agntnum IS NULL THEN 'no_agent'
                WHEN gmbf IS NULL OR bzbf IS NULL THEN 'no_amount'
                ELSE 'ok' END AS status
    FROM premium_entries
)
SELECT entry_id, status, CASE WHEN status = 'ok' THEN sale_day // 100 END AS sale_mon,
       count(*) AS copies
FROM judged
GROUP BY ALL
