WITH paused AS (
    SELECT *, visit_time - lag(visit_time) OVER (PARTITION BY viewer ORDER BY visit_time) AS pause
    FROM ${visits} WHERE viewer IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 1800 SECONDS)
                  OVER (PARTITION BY viewer ORDER BY visit_time) AS session_no
    FROM paused
)
SELECT viewer, min(visit_time) AS session_start, max(visit_time) AS session_end,
       count(*) AS visits, count(DISTINCT report_id) AS reports
FROM numbered
GROUP BY viewer, session_no
