SELECT date_trunc('hour', visit_time) AS hour_start, report_id, count(*) AS visits,
       count(*) - count(viewer) AS anonymous
FROM ${visits}
GROUP BY ALL
