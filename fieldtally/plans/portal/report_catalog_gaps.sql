WITH listed AS (SELECT report_id, count(*) AS listings FROM ${catalog_entries} GROUP BY ALL)
SELECT report_id,
       CASE WHEN listings IS NULL THEN 'uncatalogued'
            WHEN v.visits IS NULL THEN 'unvisited'
            ELSE 'unlisted' END AS gap,
       coalesce(v.visits, 0) AS visits, coalesce(listings, 0) AS catalog_lines
FROM listed FULL JOIN ${visit_counts} v USING (report_id)
WHERE listings IS NULL OR v.visits IS NULL
   OR report_id NOT IN (SELECT s.report_id FROM ${report_sections} s)
