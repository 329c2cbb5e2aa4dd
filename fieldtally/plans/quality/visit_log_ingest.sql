WITH judged AS (
    SELECT line, string_split(line, '##') AS fields,
           try_strptime(fields[3], '%Y-%m-%d %H:%M:%S') AS parsed,
           CASE WHEN len(fields) < 3 THEN 'short'
                WHEN rtrim(fields[1], ' ') = '' THEN 'no_report'
                WHEN strftime(parsed, '%Y-%m-%d %H:%M:%S') = fields[3] AND year(parsed) > 0
                THEN 'ok'
                ELSE 'bad_time' END AS status
    FROM visit_log
)
SELECT status, rtrim(fields[1], ' ') AS report_id, nullif(fields[2], '') AS viewer,
       parsed AS visit_time,
       CASE WHEN len(fields) > 3 THEN array_to_string(fields[4:], '##') END AS params,
       NULL::VARCHAR AS bad_line
FROM judged WHERE status = 'ok'
UNION ALL
SELECT status, NULL, NULL, NULL, NULL, line FROM judged WHERE status != 'ok'
