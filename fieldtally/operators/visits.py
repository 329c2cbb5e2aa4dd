"""Parse the portal's access log: ``report id##viewer##time##parameters``, one line per request."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.config import VISIT_PATTERN
from fieldtally.functions.text import (
    parse_strict_timestamp,
    extract_first_field,
    extract_remaining_fields,
    extract_report_id,
)


def matches(text: Column, pattern: str) -> Column:
    """Check whether a regex matches anywhere in ``text``; literals use a faster substring test."""
    return (
        text.contains(pattern) if re.escape(pattern) == pattern else text.rlike(pattern)
    )


def extract_nth_field(line: Column, position: int) -> Column:
    """Return the field at the 1-based ``position``, or null if the line has too few fields."""
    for _ in range(position - 1):
        line = extract_remaining_fields(line)
    return extract_first_field(line)


def filter_lines(lines: DataFrame, pattern: str, field: int | None = None) -> DataFrame:
    """Return the lines that match ``pattern`` anywhere, or in the 1-based ``field`` if given."""
    line = F.col("line")
    return lines.filter(
        matches(line if field is None else extract_nth_field(line, field), pattern)
    )


def visit_counts(
    lines: DataFrame, pattern: str = VISIT_PATTERN, field: int | None = None
) -> DataFrame:
    """Count matching lines per ``report_id``, including malformed and duplicate lines."""
    by_report = filter_lines(lines, pattern, field).groupBy(
        extract_report_id("line").alias("report_id")
    )
    return by_report.agg(F.count("*").alias("visits"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into fields and add a ``status``: ok, short, no_report or bad_time.

    ``viewer`` is null for anonymous requests; ``params`` is null if the line ends after the time.
    """
    status_sql = """
        CASE WHEN time_text IS NULL THEN 'short'
             WHEN report_id = '' THEN 'no_report'
             WHEN visit_time IS NULL THEN 'bad_time'
             ELSE 'ok'
        END"""
    return _fields(lines).withColumn("status", F.expr(status_sql)).drop("time_text")


def parse_valid_visits(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines into ``report_id``, ``viewer``, ``visit_time`` and ``params``."""
    valid_visits = _fields(lines).filter("visit_time IS NOT NULL AND report_id != ''")
    return valid_visits.drop("line", "time_text")


def parse_identified_visits(lines: DataFrame) -> DataFrame:
    """Parse valid visits, excluding anonymous ones."""
    return parse_valid_visits(lines).filter("viewer IS NOT NULL")


def _fields(lines: DataFrame) -> DataFrame:
    split_lines = (
        lines.withColumn("after_id", extract_remaining_fields("line"))
        .withColumns(
            {
                "login": extract_first_field("after_id"),
                "after_login": extract_remaining_fields("after_id"),
            }
        )
        .withColumn("time_text", extract_first_field("after_login"))
    )
    parsed_fields = F.struct(
        extract_report_id("line").alias("report_id"),
        F.expr("IF(login = '', NULL, login) AS viewer"),
        parse_strict_timestamp("time_text").alias("visit_time"),
    )
    # The generator blocks predicate pushdown, so downstream filters do not re-parse the line.
    return split_lines.select("*", F.inline(F.array(parsed_fields))).select(
        "line",
        "time_text",
        "report_id",
        "viewer",
        "visit_time",
        extract_remaining_fields("after_login").alias("params"),
    )
