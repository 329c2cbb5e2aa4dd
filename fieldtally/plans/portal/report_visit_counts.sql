SELECT pos, report_id, title, visits FROM ${catalog_entries} JOIN ${visit_counts} USING (report_id)
