"""Report portal jobs: visit counts, the report directory and usage analytics."""
