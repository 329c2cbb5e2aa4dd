"""Raw feed ingestion and audits for data quality issues that distort the reports."""
