SELECT * FROM ${report_visit_counts}
