"""Sales-force KPI reporting and report-portal analytics on Apache Spark."""

__version__ = "0.1.0"
