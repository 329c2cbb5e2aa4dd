"""Helpers for embedding job parameters as literals in a query plan."""

import json
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def timestamp_ntz_literal(timestamp: date) -> Column:
    """Return a ``timestamp_ntz`` literal, independent of the session and system time zones."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def explode_numbers(numbers: Iterable[int]) -> Column:
    """Explode a small list of integers, such as report months, into one row per value."""
    return F.expr(f"explode(CAST(array({', '.join(map(str, numbers))}) AS array<int>))")


def explode_records(records: Iterable[Mapping[str, object]], schema: str) -> Column:
    """Explode a small list of records into one row each, with the columns in ``schema``."""
    return F.inline(
        F.from_json(F.lit(json.dumps(list(records))), f"array<struct<{schema}>>")
    )
