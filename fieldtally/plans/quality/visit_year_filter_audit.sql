WITH judged AS (
    SELECT rtrim(split_part(line, '##', 1), ' ') AS report_id,
           CASE WHEN contains(split_part(line, '##', 3), '2015') THEN 'time'
                WHEN contains(split_part(line, '##', 1), '2015') THEN 'id'
                ELSE 'elsewhere' END AS found_in
    FROM visit_log WHERE contains(line, '2015')
)
SELECT report_id, count(*) AS matched, count(*) FILTER (found_in = 'time') AS in_time,
       count(*) FILTER (found_in = 'id') AS in_id,
       count(*) FILTER (found_in = 'elsewhere') AS elsewhere
FROM judged
GROUP BY report_id
