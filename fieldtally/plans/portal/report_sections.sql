SELECT DISTINCT report_id, section
FROM ${catalog_entries}
JOIN ${section_keywords} ON contains(report_id, keyword) OR contains(title, keyword)
