"""Headcounts from the roster's service intervals and from the monthly snapshots."""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.config import (
    CHANNEL_TEAM_KEYS,
    OPENING_HEADCOUNT,
    SUPERVISOR_GRADES,
    SUPERVISORS,
    UNIT_NAME_COLUMNS,
)
from fieldtally.functions.dates import in_periods, day_key_to_month_key
from fieldtally.functions.literals import explode_records
from fieldtally.operators.production import filter_channels
from fieldtally.operators.yoy import yoy_compare
from fieldtally.periods import DayWindow, month_start_windows, with_prior_year


def serves(start_day: str, end_day: str) -> Column:
    """Build a predicate for agents in service at any time from ``start_day`` through ``end_day``.

    ``leave_day`` is the first day out of service. Agents with a null ``hire_day`` never match.
    """
    hired = f"hire_day IS NOT NULL AND hire_day <= {end_day}"
    return F.expr(f"{hired} AND (leave_day IS NULL OR leave_day > {start_day})")


def get_agents_in_service(agents: DataFrame, windows: Iterable[DayWindow]) -> DataFrame:
    """Return one row per window and agent in service, with ``start_day`` and ``end_day``."""
    records = ({"start_day": start, "end_day": end} for start, end in windows)
    candidates = agents.select(
        "*", explode_records(records, "start_day int, end_day int")
    )
    return candidates.filter(serves("start_day", "end_day"))


def get_agents_at_month_start(agents: DataFrame, months: Iterable[int]) -> DataFrame:
    """Return one row per month (``mon``) and agent in service on the first day of that month."""
    active = get_agents_in_service(agents, month_start_windows(months))
    return active.withColumn("mon", day_key_to_month_key("start_day")).drop(
        "start_day", "end_day"
    )


def compute_team_headcount(
    agents: DataFrame, windows: Iterable[DayWindow]
) -> DataFrame:
    """Count the agents in service (``rl``) per channel, team and window."""
    active = get_agents_in_service(filter_channels(agents), windows)
    return active.groupBy(*CHANNEL_TEAM_KEYS, "start_day", "end_day").agg(
        F.count("*").alias("rl")
    )


def opening_headcount(agents: DataFrame, months: Collection[int]) -> DataFrame:
    """Compute year-over-year headcount on the first day of each month, per channel and team."""
    active = get_agents_at_month_start(filter_channels(agents), with_prior_year(months))
    return yoy_compare(
        active.withColumnRenamed("mon", "period"),
        CHANNEL_TEAM_KEYS,
        months,
        counts={OPENING_HEADCOUNT.key: "1"},
        unpaired_if_null=CHANNEL_TEAM_KEYS,
    )


def filter_supervisors(
    history: DataFrame, months: Iterable[int], grades: Sequence[str] = SUPERVISOR_GRADES
) -> DataFrame:
    return history.filter(in_periods("mon", months) & F.col("agtype").isin(*grades))


def compute_supervisor_headcount(
    history: DataFrame, months: Collection[int]
) -> DataFrame:
    """Count supervisor snapshot rows with a non-null agent id per unit and month, year over year.

    Snapshots identify a unit by its branch and area codes and by its names as of the snapshot.
    """
    supervisors = filter_supervisors(history, with_prior_year(months))
    return yoy_compare(
        supervisors.withColumnRenamed("mon", "period"),
        UNIT_NAME_COLUMNS,
        months,
        counts={SUPERVISORS.key: "int(agntnum IS NOT NULL)"},
    )
