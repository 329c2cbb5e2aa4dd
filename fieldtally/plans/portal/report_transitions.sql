WITH moves AS (
    SELECT lag(report_id) OVER in_order AS src, report_id AS dst,
           visit_time - lag(visit_time) OVER in_order AS pause
    FROM ${visits} WHERE viewer IS NOT NULL
    WINDOW in_order AS (PARTITION BY viewer ORDER BY visit_time, report_id)
)
SELECT src, dst, count(*) AS weight FROM moves
WHERE src != dst AND pause <= INTERVAL 1800 SECONDS
GROUP BY ALL
