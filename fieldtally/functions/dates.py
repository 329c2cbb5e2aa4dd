"""Column expressions for integer period keys and ``timestamp_ntz`` values.

Arguments are column names. Nothing here depends on the session time zone.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldtally.periods import DAY_KEYS, MONTH_KEYS, day_window


def in_periods(period: str, periods: Iterable[int]) -> Column:
    """Check whether a period key is in ``periods``, using ranges to allow predicate pushdown."""
    return F.expr(_build_range_predicate(period, _find_contiguous_ranges(periods)))


def day_in_periods(day: str, periods: Iterable[int]) -> Column:
    """Check whether a day key falls within any of ``periods``, which may mix months and days."""
    ranges = [
        (day_window(low)[0], day_window(high)[1])
        for low, high in _find_contiguous_ranges(periods)
    ]
    return F.expr(
        f"({_build_range_predicate(day, ranges)}) AND {day} % 100 >= 1 AND {day} % 100 <= 31"
    )


def is_daily(period: str) -> Column:
    return F.expr(_build_range_predicate(period, [(DAY_KEYS[0], DAY_KEYS[-1])]))


def is_monthly(period: str) -> Column:
    return F.expr(_build_range_predicate(period, [(MONTH_KEYS[0], MONTH_KEYS[-1])]))


def is_valid_month(period: str) -> Column:
    return is_monthly(period) & F.expr(f"{period} % 100 BETWEEN 1 AND 12")


def is_valid_day(day: str) -> Column:
    """Check whether a day key is a valid date; false for null and keys such as 0 or 20160231."""
    month_length = f"day(last_day(make_date({day} div 10000, {day} div 100 % 100, 1)))"
    in_month = F.expr(
        f"{day} % 100 >= 1 AND ({day} % 100 <= 28 OR {day} % 100 <= {month_length})"
    )
    return F.when(is_valid_month(f"({day} div 100)"), in_month).otherwise(False)


def day_key_to_month_key(day: str) -> Column:
    return F.expr(f"int({day} div 100)")


def timestamp_to_month_key(timestamp: str) -> Column:
    return F.expr(f"year({timestamp}) * 100 + month({timestamp})")


def timestamp_to_day_key(timestamp: str) -> Column:
    return F.expr(
        f"year({timestamp}) * 10000L + month({timestamp}) * 100 + day({timestamp})"
    )


def add_one_year(period: str) -> Column:
    """Shift a month or day key forward by one year."""
    return F.col(period) + F.when(is_daily(period), 10_000).otherwise(100)


def next_month(month: str) -> Column:
    return F.expr(f"IF({month} % 100 = 12, {month} + 89, {month} + 1)")


def to_month_index(month: str) -> Column:
    """Convert a month key to an index that is consecutive across year boundaries."""
    return F.expr(f"int({month} div 100 * 12 + {month} % 100)")


def to_wall_clock_seconds(timestamp: str) -> Column:
    """Convert a timestamp to wall-clock seconds since 0001-01-01 00:00:00."""
    return F.expr(f"bigint({timestamp} - TIMESTAMP_NTZ '0001-01-01 00:00:00')")


def _find_contiguous_ranges(numbers: Iterable[int]) -> list[tuple[int, int]]:
    unique_numbers = set(numbers)
    starts = sorted(n for n in unique_numbers if n - 1 not in unique_numbers)
    ends = sorted(n for n in unique_numbers if n + 1 not in unique_numbers)
    return list(zip(starts, ends, strict=True))


def _build_range_predicate(column: str, ranges: Iterable[tuple[int, int]]) -> str:
    predicates = [f"{column} >= {low} AND {column} <= {high}" for low, high in ranges]
    return " OR ".join(predicates) or "false"
