WITH titles AS (SELECT report_id, arg_min(title, pos) AS title FROM ${catalog_entries} GROUP BY ALL)
SELECT section, mon,
       (row_number() OVER (PARTITION BY section, mon ORDER BY count(*) DESC, report_id))::INT
           AS place,
       report_id, title, count(*) AS visits
FROM ${visits} JOIN ${report_sections} USING (report_id) JOIN titles USING (report_id)
GROUP BY section, mon, report_id, title
QUALIFY place <= 5
