"""Aggregate ledger entries into agent and team production metrics.

Premium bounds and tiers apply to an agent's sales under one team in one period, so entries are
first aggregated per agent. Map-side partial aggregation handles the skew from an agent who
accounts for a large share of the ledger.
"""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.config import (
    CHANNEL_TEAM_KEYS,
    CHANNELS,
    PREMIUM_KPIS,
    PREMIUM_LIMIT,
    PRODUCTION_KPIS,
    ProductionKpi,
)
from fieldtally.functions.amounts import count_where, total
from fieldtally.functions.dates import (
    day_in_periods,
    in_periods,
    is_valid_month,
    day_key_to_month_key,
)
from fieldtally.operators.yoy import yoy_compare
from fieldtally.periods import is_day_key, with_prior_year

# The wide year-over-year premium columns, aliased to the ledger's column names.
PREMIUM_COLUMNS = tuple(
    f"{kpi.key}_{side} AS {kpi.amount}_{side}"
    for kpi in PREMIUM_KPIS
    for side in ("this", "last")
)


def filter_channels(df: DataFrame, channels: Iterable[str] = CHANNELS) -> DataFrame:
    return df.filter(F.col("channel").isin(*channels))


def filter_sales_window(
    entries: DataFrame, start_day: int, end_day: int, channels: Iterable[str] = CHANNELS
) -> DataFrame:
    """Filter entries to ``channels`` and the inclusive range ``start_day`` to ``end_day``."""
    return filter_channels(entries, channels).filter(
        F.col("sale_day").between(start_day, end_day)
    )


def filter_months(entries: DataFrame, months: Iterable[int]) -> DataFrame:
    """Filter entries to ``months`` across all channels and add the month key as ``mon``."""
    filtered = entries.filter(day_in_periods("sale_day", months))
    return filtered.withColumn("mon", day_key_to_month_key("sale_day"))


def get_monthly_entries(entries: DataFrame, months: Iterable[int]) -> DataFrame:
    """Apply :func:`filter_months` to the reported channels only."""
    return filter_months(filter_channels(entries), months)


def get_all_monthly_entries(entries: DataFrame) -> DataFrame:
    """Like :func:`get_monthly_entries`, but for all valid calendar months."""
    with_month = filter_channels(entries).withColumn(
        "mon", day_key_to_month_key("sale_day")
    )
    return with_month.filter(
        is_valid_month("mon") & F.expr("sale_day % 100 BETWEEN 1 AND 31")
    )


def aggregate_premiums(entries: DataFrame, *keys: str) -> DataFrame:
    """Count ``entries`` and sum ``gmbf`` and ``bzbf`` per key, treating null amounts as 0."""
    return entries.groupBy(*keys).agg(
        F.count("*").alias("entries"),
        total("gmbf").alias("gmbf"),
        total("bzbf").alias("bzbf"),
    )


def aggregate_agent_periods(entries: DataFrame, periods: Collection[int]) -> DataFrame:
    """Aggregate by channel, team, agent and ``period`` for ``periods`` and those a year earlier.

    Monthly and daily grains share one scan: an entry counts once for each period that contains it.
    """
    target_periods = with_prior_year(periods)
    grains = [
        F.col("sale_day") if is_daily else day_key_to_month_key("sale_day")
        for is_daily in sorted({is_day_key(period) for period in periods})
    ]
    period_entries = (
        filter_channels(entries)
        .filter(day_in_periods("sale_day", target_periods))
        .withColumn("period", F.explode(F.array(*grains).cast("array<int>")))
        .filter(in_periods("period", target_periods))
    )
    return aggregate_premiums(period_entries, *CHANNEL_TEAM_KEYS, "agntnum", "period")


def build_premium_predicate(floor: int, ceiling: int, premium_col: str = "bzbf") -> str:
    """Build a SQL predicate for agent totals within the inclusive bounds."""
    return f"{premium_col} >= {floor} AND {premium_col} <= {ceiling}"


def filter_premium_range(
    totals: DataFrame, floor: int, ceiling: int = PREMIUM_LIMIT
) -> DataFrame:
    """Return the agent totals whose standard premium is within the inclusive bounds."""
    return totals.filter(build_premium_predicate(floor, ceiling))


def build_kpi_predicate(kpi: ProductionKpi) -> str:
    """Build a SQL predicate for agent totals that qualify for ``kpi``."""
    return build_premium_predicate(kpi.floor, kpi.ceiling)


def compute_team_kpi(
    entries: DataFrame,
    floor: int,
    ceiling: int,
    premium_col: str = "bzbf",
    exclude_floor: bool = False,
) -> DataFrame:
    """Sum premiums and count agents per channel and team, for agent totals within the bounds.

    The bounds apply to ``premium_col``, and ``exclude_floor`` makes the lower bound exclusive.
    Teams with no qualifying agents get zeros.
    """
    predicate = build_premium_predicate(floor, ceiling, premium_col)
    if exclude_floor:
        predicate += f" AND {premium_col} > {floor}"
    return (
        aggregate_premiums(entries, *CHANNEL_TEAM_KEYS, "agntnum")
        .groupBy(*CHANNEL_TEAM_KEYS)
        .agg(
            total("gmbf", where=predicate).alias("gmbf_range"),
            total("bzbf", where=predicate).alias("bzbf_range"),
            count_where(predicate).alias("rl_range"),
        )
    )


def compute_production_yoy(
    totals: DataFrame,
    periods: Collection[int],
    kpis: Sequence[ProductionKpi] = PRODUCTION_KPIS,
    keys: Sequence[str] = CHANNEL_TEAM_KEYS,
    null_safe: bool = False,
) -> DataFrame:
    """Compute all ``kpis`` year over year from the output of :func:`aggregate_agent_periods`.

    Returns ``<kpi key>_this``, ``<kpi key>_last`` and the underlying ``entries`` counts. A unit
    with a null key is matched across years only if ``null_safe`` is set.
    """
    kpi_exprs = {
        kpi: f"IF({build_kpi_predicate(kpi)}, {kpi.amount or 1}, NULL)" for kpi in kpis
    }
    return yoy_compare(
        totals,
        keys,
        periods,
        amounts={kpi.key: kpi_exprs[kpi] for kpi in kpis if kpi.amount},
        counts={kpi.key: kpi_exprs[kpi] for kpi in kpis if not kpi.amount}
        | {"entries": "entries"},
        unpaired_if_null=() if null_safe else keys,
    )
