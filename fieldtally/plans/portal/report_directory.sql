SELECT section_pos, section, keyword_pos, keyword,
       (row_number() OVER (PARTITION BY section_pos ORDER BY keyword_pos, pos))::INT AS item_pos,
       pos, report_id, title, visits
FROM ${report_visit_counts}
JOIN ${section_keywords} ON contains(report_id || '##' || title || '##' || visits, keyword)
