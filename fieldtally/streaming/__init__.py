"""Structured Streaming jobs that update tables incrementally as ledger and log files arrive.

Entries are posted up to a year late and must not be dropped, so no job uses a watermark. Each job
stores its table and checkpoint under one target directory and can be stopped at any point.
"""
