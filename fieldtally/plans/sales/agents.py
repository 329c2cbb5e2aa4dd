"""Agent-level premium reports: monthly production, tiers and reversals."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.config import DEFAULT_RUN_TIME, TIER_FLOORS
from fieldtally.functions.amounts import count_where, highest_tier, ratio, total
from fieldtally.functions.dates import in_periods, next_month
from fieldtally.functions.literals import explode_numbers
from fieldtally.operators.production import filter_premium_range, aggregate_premiums
from fieldtally.operators.sequences import (
    MAX_WINDOW_ROWS,
    aggregate_consecutive_months,
    add_running_sums,
    get_top_n_per_group,
)
from fieldtally.periods import history_months
from fieldtally.plans.inputs import read_agent_entries, reported_entries
from fieldtally.sources.tables import Source, scan_table

# Sentinel tier values for the migration matrix.
TIER_OUT_OF_RANGE = -1
TIER_NO_ENTRIES = -2


def agent_monthly_production(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compute each agent's premiums and highest tier per channel and month, across teams."""
    keys = ("channel", "agntnum", "mon")
    totals = aggregate_premiums(reported_entries(spark, source, run_time), *keys)
    return (
        _with_agent_name(totals, scan_table(spark, source, "agents"))
        .select(*keys, "agntname", "entries", "gmbf", "bzbf")
        .withColumn("tier", highest_tier("bzbf"))
    )


def agent_leaderboard(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    places: int = 10,
) -> DataFrame:
    """Return the top ``places`` agents by standard premium per channel, branch and month."""
    group_keys = ("channel", "branch", "mon")
    totals = aggregate_premiums(
        read_agent_entries(spark, source, run_time), *group_keys, "agntnum"
    )
    eligible_agents = filter_premium_range(totals, floor=0)
    top_agents = get_top_n_per_group(
        eligible_agents, group_keys, [F.desc("bzbf"), "agntnum"], places
    )
    with_names = _with_agent_name(top_agents, scan_table(spark, source, "agents"))
    return with_names.select(*group_keys, "place", "agntnum", "agntname", "bzbf")


def agent_qualifying_streaks(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    tier: int = 3_000,
) -> DataFrame:
    """Find each agent's streaks of consecutive months qualifying for ``tier``, with premium totals."""
    totals = aggregate_premiums(
        read_agent_entries(spark, source, run_time), "agntnum", "mon"
    )
    qualifying_months = filter_premium_range(totals, floor=tier)
    return aggregate_consecutive_months(
        qualifying_months, ["agntnum"], total("bzbf").alias("bzbf")
    )


def tier_migration_matrix(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count agents by month-over-month tier transition.

    Tier -1 marks a total outside every tier's range, and -2 a month with no entries.
    """
    agent_window = Window.partitionBy("agntnum").orderBy("mon")
    tiers = aggregate_premiums(
        read_agent_entries(spark, source, run_time), "agntnum", "mon"
    ).select(
        "agntnum",
        "mon",
        next_month("mon").alias("next_mon"),
        F.coalesce(highest_tier("bzbf"), F.lit(TIER_OUT_OF_RANGE)).alias("tier"),
    )
    with_adjacent_months = tiers.withColumns(
        {
            "previous_tier": F.lag("tier").over(agent_window),
            "sold_before": F.lag("next_mon").over(agent_window) == F.col("mon"),
            "sells_after": F.lead("mon").over(agent_window) == F.col("next_mon"),
        }
    )
    # Emit each month's incoming transition, plus an outgoing one if the next month has no entries.
    transitions = with_adjacent_months.selectExpr(f"""
        stack(2, mon, IF(sold_before, previous_tier, {TIER_NO_ENTRIES}), tier,
                 IF(sells_after, NULL, next_mon), tier, {TIER_NO_ENTRIES}) AS (mon, from_tier, to_tier)
    """)
    return (
        transitions.filter(in_periods("mon", history_months(run_time)[1:]))
        .groupBy("mon", "from_tier", "to_tier")
        .agg(F.count("*").alias("n_agents"))
    )


def tier_attainment_days(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Find the entry at which each agent's monthly running total first reached each tier.

    ``kept`` indicates whether the month's final total still meets the tier threshold.
    Agent-month partitions with more than ``max_window_rows`` entries are split across tasks.
    """
    entries = read_agent_entries(spark, source, run_time)
    running_totals = add_running_sums(
        entries.select("agntnum", "mon", "sale_day", "entry_id", "bzbf"),
        keys=["agntnum", "mon"],
        order=["sale_day", "entry_id"],
        values={"premium": F.expr("coalesce(bzbf, 0)")},
        block=F.expr("struct(sale_day, shiftright(entry_id, 16) AS id_range)"),
        max_window_rows=max_window_rows,
    )
    # A threshold can be crossed again after a reversal, so keep the earliest crossing.
    return (
        running_totals.withColumn(
            "premium_before", F.expr("premium_so_far - premium_tied")
        )
        .filter(f"premium_before < {TIER_FLOORS[-1]}")
        .withColumn("tier", explode_numbers(tier for tier in TIER_FLOORS if tier > 0))
        .filter("premium_so_far >= tier AND premium_before < tier")
        .groupBy("agntnum", "mon", "tier")
        .agg(
            F.expr(
                "min(struct(sale_day, entry_id, premium_overall >= tier AS kept)) AS reached"
            )
        )
        .select(
            "agntnum",
            "mon",
            "tier",
            "reached.entry_id",
            "reached.sale_day",
            "reached.kept",
        )
    )


def policy_reversal_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of each agent's gross written premium that was later reversed.

    Resent entries are deduplicated. Each policy is attributed to the agent on its first posted sale.
    """
    policies = (
        scan_table(spark, source, "premium_entries")
        .filter("policy_no IS NOT NULL AND gmbf != 0")
        .select("entry_id", "policy_no", "agntnum", "posted_at", "gmbf")
        .distinct()
        .groupBy("policy_no")
        .agg(
            F.expr(
                "min(struct(posted_at, entry_id, agntnum)) FILTER (WHERE gmbf > 0) AS sale"
            ),
            total("gmbf", where="gmbf > 0").alias("sold"),
            total("-gmbf", where="gmbf < 0").alias("undone"),
        )
    )
    return (
        policies.filter("sold > 0")
        .groupBy("sale.agntnum")
        .agg(
            F.count("*").alias("policies"),
            count_where("undone >= sold").alias("fully_reversed"),
            count_where("undone > 0 AND undone < sold").alias("partly_reversed"),
            total("sold").alias("written"),
            total("undone").alias("reversed"),
        )
        .withColumn("reversal_rate", ratio("reversed", "written"))
    )


def approx_agent_premium_quantiles(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles of agents' monthly standard premium, for calibrating tier thresholds."""
    percentiles = (25, 50, 90, 99)
    estimates = F.percentile_approx(
        "bzbf", [p / 100 for p in percentiles], int(1 / rank_error)
    )
    premium_stats = (
        aggregate_premiums(
            read_agent_entries(spark, source, run_time), "channel", "mon", "agntnum"
        )
        .groupBy("channel", "mon")
        .agg(
            F.count("*").alias("n_agents"),
            estimates.alias("estimates"),
            F.min("bzbf").alias("smallest"),
            F.max("bzbf").alias("largest"),
        )
    )
    # Clamp to the true min and max: the sketch stores doubles, so rounding can push estimates past them.
    quantile_exprs = (
        f"greatest(smallest, least(largest, estimates[{i}])) AS p{percentile}"
        for i, percentile in enumerate(percentiles)
    )
    return premium_stats.selectExpr("channel", "mon", "n_agents", *quantile_exprs)


def _with_agent_name(df: DataFrame, agents: DataFrame) -> DataFrame:
    return df.join(
        agents.selectExpr("agntnum", "trim(agntname) AS agntname"), "agntnum", "left"
    )
