"""Workforce reports and tables: headcount, assignments and the reporting hierarchy."""
