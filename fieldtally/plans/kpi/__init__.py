"""Jobs that compute, refresh, validate and publish the year-over-year KPI table."""
