"""Build long-format KPI rows and the slices used to selectively overwrite the KPI table.

Base rows are the team-level rows of a single channel. All other rows are sums of base rows.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.config import (
    ALL_KPIS,
    CATEGORIES,
    MERGED_CATEGORY,
    PRODUCTION_KPIS,
    SUPERVISOR_CHANNEL,
    SUPERVISORS,
    TEAM,
    TOTAL,
    UNIT_NAME_COLUMNS,
    Kpi,
)
from fieldtally.functions.amounts import AMOUNT_TYPE
from fieldtally.functions.dates import in_periods
from fieldtally.functions.literals import timestamp_ntz_literal, quoted
from fieldtally.periods import is_day_key, with_prior_year
from fieldtally.sources.schemas import KPI_SCHEMA

BASE_ROW_PREDICATE = (
    f"category != {quoted(MERGED_CATEGORY)} AND series = {quoted(TEAM)} "
    f"AND (branch IS NULL OR branch != {quoted(TOTAL)})"
)


class Slice(NamedTuple):
    """Key for the rows of one category, level, KPI and period, which are overwritten together."""

    category: str
    series: str
    kpi_name: str
    kpi_mon: int


def build_kpi_slices(
    periods: Iterable[int], kpis: Sequence[Kpi] = ALL_KPIS
) -> list[Slice]:
    """Return the team slices that a run writes for ``periods``: 23 per month and 20 per day."""
    return [
        Slice(category, TEAM, kpi.label, period)
        for period in periods
        for channel, category in CATEGORIES.items()
        for kpi in kpis
        if kpi in PRODUCTION_KPIS or not is_day_key(period)
        if kpi != SUPERVISORS or channel == SUPERVISOR_CHANNEL
    ]


def get_slice_periods(slices: Iterable[Slice]) -> list[int]:
    return sorted({s.kpi_mon for s in slices})


def find_affected_slices(
    sales: DataFrame, periods: Sequence[int], kpis: Sequence[Kpi]
) -> list[Slice]:
    """Return the slices of ``periods`` whose current or prior-year values depend on ``sales``.

    ``sales`` must have a reported ``channel`` and a ``period``. Their distinct pairs are collected
    to the driver.
    """
    relevant = sales.filter(in_periods("period", with_prior_year(periods)))
    pairs = relevant.select("channel", "period").distinct().collect()
    sales_keys = {(CATEGORIES[channel], period) for channel, period in pairs}
    return [
        s
        for s in build_kpi_slices(periods, kpis)
        if any(
            (s.category, period) in sales_keys
            for period in with_prior_year([s.kpi_mon])
        )
    ]


def in_slices(slices: Iterable[Slice]) -> Column:
    """Build a predicate for rows in ``slices``. KPIs with the same periods share one clause."""
    periods_by_kpi = defaultdict(set)
    for category, series, kpi_name, period in slices:
        periods_by_kpi[category, series, kpi_name].add(period)
    kpi_groups = defaultdict(list)
    for (category, series, kpi_name), periods in periods_by_kpi.items():
        kpi_groups[category, series, frozenset(periods)].append(quoted(kpi_name))

    condition = F.lit(False)
    for (category, series, periods), kpi_names in kpi_groups.items():
        label_predicate = f"category = {quoted(category)} AND series = {quoted(series)}"
        group_predicate = F.expr(
            f"{label_predicate} AND kpi_name IN ({', '.join(kpi_names)})"
        )
        condition |= group_predicate & in_periods("kpi_mon", periods)
    return condition


def filter_slice(df: DataFrame, **filters: str | int) -> DataFrame:
    """Return the rows that match all equality filters, such as ``kpi_name=..., kpi_mon=...``."""
    for column, value in filters.items():
        df = df.filter(F.col(column) == value)
    return df


def is_single_channel() -> Column:
    return F.col("category") != MERGED_CATEGORY


def is_base_row() -> Column:
    return F.expr(BASE_ROW_PREDICATE)


def unpivot_kpis(
    wide: DataFrame, keys: Sequence[str], kpis: Sequence[Kpi]
) -> DataFrame:
    """Unpivot each KPI's column pair into a row, dropping rows whose current value is null."""
    stack_args = ", ".join(
        f"{quoted(kpi.label)}, CAST({kpi.key}_this AS {AMOUNT_TYPE}), CAST({kpi.key}_last AS {AMOUNT_TYPE})"
        for kpi in kpis
    )
    return (
        wide.selectExpr(
            "*", f"stack({len(kpis)}, {stack_args}) AS (kpi_name, this_mon, last_mon)"
        )
        .filter("this_mon IS NOT NULL")
        .select(*keys, "kpi_name", "kpi_mon", "this_mon", "last_mon")
    )


def to_kpi_schema(metrics: DataFrame, run_time: datetime) -> DataFrame:
    """Conform team metrics with display names and a ``channel`` to the 11-column KPI schema."""
    cases = " ".join(
        f"WHEN {quoted(c)} THEN {quoted(label)}" for c, label in CATEGORIES.items()
    )
    derived_cols = {
        "category": F.expr(f"CASE channel {cases} END"),
        "series": F.lit(TEAM),
        "processing_time": timestamp_ntz_literal(run_time),
    }
    return metrics.withColumns(derived_cols).select(*KPI_SCHEMA.names)


def to_slice_rows(
    wide: DataFrame, slices: Collection[Slice], run_time: datetime
) -> DataFrame:
    """Convert wide team metrics with all four display names into KPI rows for ``slices``."""
    kpi_names = {s.kpi_name for s in slices}
    kpis = [kpi for kpi in ALL_KPIS if kpi.label in kpi_names]
    metrics = unpivot_kpis(wide, ("channel", *UNIT_NAME_COLUMNS), kpis)
    return to_kpi_schema(metrics, run_time).filter(in_slices(slices))


def union_kpi_rows(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
