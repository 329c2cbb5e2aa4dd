SELECT report_id, 201600 + v.mon % 100 AS mon,
       count(*) FILTER (v.mon > 201600) AS visits_this,
       count(*) FILTER (v.mon < 201600) AS visits_last,
       count(DISTINCT viewer) FILTER (v.mon > 201600) AS viewers_this,
       count(DISTINCT viewer) FILTER (v.mon < 201600) AS viewers_last
FROM ${visits} v
WHERE year(visit_time) IN (2015, 2016)
GROUP BY ALL
