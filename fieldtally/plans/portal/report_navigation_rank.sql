WITH RECURSIVE links AS MATERIALIZED ${report_transitions},
nodes AS MATERIALIZED (
    SELECT report_id, count(*) OVER () AS n,
           (SELECT coalesce(sum(weight), 0) FROM links WHERE dst = report_id)::BIGINT AS in_weight,
           (SELECT coalesce(sum(weight), 0) FROM links WHERE src = report_id)::BIGINT AS out_weight
    FROM (SELECT src AS report_id FROM links UNION SELECT dst FROM links)
), scores AS (
    SELECT 0 AS iteration, report_id, n, in_weight, out_weight, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, report_id, n, in_weight, out_weight,
           0.15::DOUBLE / n + 0.85::DOUBLE * (
               coalesce(received, 0) + coalesce(sum(score) FILTER (out_weight = 0) OVER (), 0) / n)
    FROM scores
    LEFT JOIN (SELECT dst, sum(score * weight / out_weight) AS received
               FROM scores JOIN links ON src = report_id GROUP BY dst) ON dst = report_id
    WHERE iteration < 20
)
SELECT report_id, in_weight, out_weight, score FROM scores WHERE iteration = 20
