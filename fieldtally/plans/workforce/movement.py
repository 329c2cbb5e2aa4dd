"""Workforce movement reports: headcount, hires, departures and cohort retention."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.config import DEFAULT_RUN_TIME, STANDARD_PREMIUM, TIER_KPIS
from fieldtally.functions.amounts import count_where, ratio, total
from fieldtally.functions.dates import (
    day_in_periods,
    to_month_index,
    day_key_to_month_key,
    next_month,
)
from fieldtally.functions.literals import explode_numbers
from fieldtally.operators.headcount import (
    serves,
    get_agents_at_month_start,
    compute_team_headcount,
)
from fieldtally.operators.production import (
    build_kpi_predicate,
    filter_channels,
    filter_months,
    get_monthly_entries,
    aggregate_premiums,
)
from fieldtally.periods import history_months, quarter_windows
from fieldtally.sources.tables import Source, scan_table

_AREA_MONTH_KEYS = ("channel", "branch", "aracde", "mon")


def team_window_headcount(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count each team's agents in service at any point in each quarter, from the prior year on."""
    quarters = quarter_windows(history_months(run_time))
    return compute_team_headcount(scan_table(spark, source, "agents"), quarters)


def headcount_movement(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compute each area's monthly headcount roll-forward: opening, hires, departures and closing."""
    return (
        filter_channels(scan_table(spark, source, "agents"))
        .withColumn("mon", explode_numbers(history_months(run_time)))
        .withColumns(
            {"opens": F.expr("mon * 100 + 1"), "closes": next_month("mon") * 100 + 1}
        )
        .withColumns(
            {
                "at_open": serves("opens", "opens"),
                "at_close": serves("closes", "closes"),
            }
        )
        .filter("at_open OR at_close")
        .groupBy(*_AREA_MONTH_KEYS)
        .agg(
            count_where("at_open").alias("opening"),
            count_where("NOT at_open").alias("joined"),
            count_where("NOT at_close").alias("departed"),
            count_where("at_close").alias("closing"),
        )
    )


def area_activity_rates(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compute active agents and standard premium relative to opening headcount, by area and month."""
    months = history_months(run_time)
    roster_agents = get_agents_at_month_start(
        filter_channels(scan_table(spark, source, "agents")), months
    )
    entries = get_monthly_entries(scan_table(spark, source, "premium_entries"), months)
    return (
        aggregate_premiums(entries, *_AREA_MONTH_KEYS, "agntnum")
        .unionByName(
            roster_agents.selectExpr(*_AREA_MONTH_KEYS, "1 AS head"),
            allowMissingColumns=True,
        )
        .groupBy(*_AREA_MONTH_KEYS)
        .agg(
            F.count("head").alias("opening"),
            count_where(build_kpi_predicate(TIER_KPIS[0])).alias("active"),
            total("bzbf", where=build_kpi_predicate(STANDARD_PREMIUM)).alias("bzbf"),
        )
        .withColumn("activity_rate", ratio("active", "opening"))
        .withColumn("bzbf_per_head", ratio("bzbf", "opening"))
    )


def hire_cohort_retention(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compute monthly retention, selling agents and standard premium for each hire-month cohort."""
    months = history_months(run_time)
    cohort_month_keys = ("channel", "hire_mon", "mon")
    hires = (
        filter_channels(scan_table(spark, source, "agents"))
        .filter(day_in_periods("hire_day", months))
        .select(
            "agntnum",
            "channel",
            day_key_to_month_key("hire_day").alias("hire_mon"),
            "leave_day",
        )
    )
    agent_months = hires.withColumn("mon", explode_numbers(months)).selectExpr(
        *cohort_month_keys, "leave_day IS NULL OR leave_day > mon * 100 + 31 AS remains"
    )
    entries = filter_months(scan_table(spark, source, "premium_entries"), months)
    sales = aggregate_premiums(entries, "agntnum", "mon").join(hires, "agntnum")
    return (
        agent_months.unionByName(
            sales.select(*cohort_month_keys, "bzbf"), allowMissingColumns=True
        )
        .filter("mon >= hire_mon")
        .withColumn("age", to_month_index("mon") - to_month_index("hire_mon"))
        .groupBy(*cohort_month_keys, "age")
        .agg(
            F.count("remains").alias("hired"),
            count_where("remains").alias("retained"),
            F.count("bzbf").alias("sellers"),
            total("bzbf").alias("bzbf"),
        )
    )
