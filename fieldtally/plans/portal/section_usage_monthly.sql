SELECT section, mon, count(*) AS visits, count(DISTINCT viewer) AS viewers,
       count(DISTINCT report_id) AS reports
FROM ${visits} LEFT JOIN ${report_sections} USING (report_id)
GROUP BY ALL
