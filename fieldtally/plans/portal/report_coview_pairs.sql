WITH contents AS (
    SELECT viewer, visit_time::DATE AS visit_date, report_id,
           count(*) OVER (PARTITION BY report_id) AS baskets
    FROM ${visits} WHERE viewer IS NOT NULL
    GROUP BY viewer, visit_date, report_id
)
SELECT a.report_id AS report_a, b.report_id AS report_b, count(*) AS together,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) / (a.baskets + b.baskets - count(*)) AS jaccard
FROM contents a JOIN contents b USING (viewer, visit_date)
WHERE a.report_id < b.report_id
GROUP BY a.report_id, b.report_id, a.baskets, b.baskets HAVING count(*) >= 2
