"""The reporting calendar: which periods a run covers.

A period is an integer, ``yyyyMM`` for a month or ``yyyyMMdd`` for a day. Periods compare as
numbers, never as dates: every month runs from day 1 to day 31, so an entry keyed 31 February still
counts for February, and 29 February is compared with 29 February of the prior year.
"""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from fieldtally.config import EVENING_CUTOFF_HOUR, EVENING_LAG_DAYS, MORNING_RUN_HOUR

DAY_KEYS = range(10_000_000, 100_000_000)
MONTH_KEYS = range(100_000, 1_000_000)

DayWindow = tuple[int, int]


def to_month_key(day: date) -> int:
    return day.year * 100 + day.month


def to_day_key(day: date) -> int:
    return to_month_key(day) * 100 + day.day


def is_day_key(period: int) -> bool:
    return period in DAY_KEYS


def month_start_date(month: int) -> date:
    return date(month // 100, month % 100, 1)


def day_window(period: int) -> DayWindow:
    """Return the first and last day key of a period."""
    return (
        (period, period)
        if is_day_key(period)
        else (period * 100 + 1, period * 100 + 31)
    )


def add_months(month: int, num_months: int) -> int:
    year, month_index = divmod(month // 100 * 12 + month % 100 - 1 + num_months, 12)
    return year * 100 + month_index + 1


def month_range(start_month: int, end_month: int) -> list[int]:
    """Return the month keys from ``start_month`` to ``end_month``, inclusive."""
    return [
        month for month in range(start_month, end_month + 1) if 1 <= month % 100 <= 12
    ]


def ytd_months(run_time: date) -> list[int]:
    """Return the month keys from January through the run month."""
    return month_range(run_time.year * 100 + 1, to_month_key(run_time))


def history_months(run_time: date) -> list[int]:
    """Return the month keys from January of the prior year through the run month."""
    return month_range((run_time.year - 1) * 100 + 1, to_month_key(run_time))


def ytd_days(run_time: date) -> list[int]:
    """Return the day keys from 1 January through the run date."""
    year_start = date(run_time.year, 1, 1)
    return [
        to_day_key(year_start + timedelta(n))
        for n in range(run_time.timetuple().tm_yday)
    ]


def morning_run_time(day: date) -> datetime:
    """Return the start time of the day's first refresh."""
    return datetime(day.year, day.month, day.day, MORNING_RUN_HOUR)


def get_refresh_months(
    run_time: datetime,
    cutoff_hour: int = EVENING_CUTOFF_HOUR,
    lag_days: int = EVENING_LAG_DAYS,
) -> list[int]:
    """Return the year-to-date months before ``cutoff_hour``, else the month of ``lag_days`` ago."""
    if run_time.hour < cutoff_hour:
        return ytd_months(run_time)
    return [to_month_key(run_time - timedelta(lag_days))]


def prior_year_periods(periods: Iterable[int]) -> list[int]:
    return [period - (10_000 if is_day_key(period) else 100) for period in periods]


def with_prior_year(periods: Iterable[int]) -> list[int]:
    """Return ``periods`` and their prior-year equivalents for a year-over-year comparison."""
    current_periods = set(periods)
    return sorted(current_periods.union(prior_year_periods(current_periods)))


def month_start_windows(months: Iterable[int]) -> list[DayWindow]:
    """Return a single-day window for the first day of each month."""
    return [(month * 100 + 1, month * 100 + 1) for month in months]


def quarter_windows(months: Iterable[int]) -> list[DayWindow]:
    """Return the actual first and last day of each calendar quarter that overlaps ``months``."""
    quarter_starts = sorted({month - (month % 100 - 1) % 3 for month in months})
    return [
        (
            month * 100 + 1,
            to_day_key(month_start_date(add_months(month, 3)) - timedelta(1)),
        )
        for month in quarter_starts
    ]
