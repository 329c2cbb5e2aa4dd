"""Data quality audits for source issues that would silently mislabel, merge or miscount rows."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.config import (
    CHANNEL_TEAM_KEYS,
    CHANNELS,
    DEFAULT_RUN_TIME,
    DEPARTMENT,
    STANDARD_PREMIUM,
    TEAM,
    TEAM_CODE_COLUMNS,
    VISIT_PATTERN,
)
from fieldtally.functions.amounts import count_where, tally, total
from fieldtally.functions.dates import day_in_periods, in_periods, day_key_to_month_key
from fieldtally.functions.literals import quoted
from fieldtally.functions.text import (
    extract_first_field,
    extract_remaining_fields,
    extract_report_id,
)
from fieldtally.operators.headcount import get_agents_at_month_start
from fieldtally.operators.naming import add_display_names
from fieldtally.operators.production import build_kpi_predicate, aggregate_premiums
from fieldtally.operators.visits import filter_lines, matches
from fieldtally.periods import history_months, with_prior_year, ytd_months
from fieldtally.plans.inputs import read_lookups
from fieldtally.sources.schemas import LOOKUP_KEYS
from fieldtally.sources.tables import Source, scan_table

# Maps each code column to the lookup table it references.
_LOOKUP_TABLE_BY_COLUMN = {
    "branch": "branches",
    "aracde": "areas",
    "agntnum": "agents",
    "partnum": "agents",
    "teamnum": "agents",
}
_AUDITED_TABLES = ("premium_entries", "agents", "agent_history")


def unknown_code_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find source codes that are null or missing from their lookup, causing unnamed KPI rows."""
    code_counts = (
        _count_code_values(scan_table(spark, source, name), name)
        for name in _AUDITED_TABLES
    )
    lookup_codes = (
        scan_table(spark, source, name).selectExpr(
            f"'{name}' AS lookup", f"{column} AS code"
        )
        for name, column in LOOKUP_KEYS.items()
    )
    return (
        reduce(DataFrame.union, code_counts)
        .join(reduce(DataFrame.union, lookup_codes), ["lookup", "code"], "anti")
        .select("source_table", "source_column", "code", "n_rows")
    )


def _count_code_values(df: DataFrame, table_name: str) -> DataFrame:
    """Count the occurrences of each value in each code column, in a single scan."""
    stack_args = [
        f"'{c}', '{lookup}', {c}"
        for c, lookup in _LOOKUP_TABLE_BY_COLUMN.items()
        if c in df.columns
    ]
    codes = df.selectExpr(f"stack({len(stack_args)}, {', '.join(stack_args)})")
    return (
        codes.toDF("source_column", "lookup", "code")
        .groupBy("source_column", "lookup", "code")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("source_table", F.lit(table_name))
    )


def out_of_service_production(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales made while the agent was not in service per the roster, by agent and reason."""
    sales = scan_table(spark, source, "premium_entries").filter(
        "gmbf > 0 AND agntnum IS NOT NULL AND sale_day IS NOT NULL"
    )
    service_periods = scan_table(spark, source, "agents").selectExpr(
        "agntnum", "hire_day", "leave_day", "true AS listed"
    )
    reason_expr = """
        CASE WHEN listed IS NULL THEN 'not_on_roster'
             WHEN hire_day IS NULL THEN 'no_hire_day'
             WHEN sale_day < hire_day THEN 'before_hire'
             WHEN sale_day >= leave_day THEN 'after_leave'
        END"""
    return (
        aggregate_premiums(sales, "agntnum", "sale_day")
        .join(service_periods, "agntnum", "left")
        .withColumn("reason", F.expr(reason_expr))
        .filter("reason IS NOT NULL")
        .groupBy("agntnum", "reason")
        .agg(
            tally("entries").alias("entries"),
            total("gmbf").alias("gmbf"),
            F.min("sale_day").alias("first_day"),
            F.max("sale_day").alias("last_day"),
        )
    )


def unreported_premium_audit(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Reconcile each branch's ledger with its monthly KPIs, breaking down exclusions by reason.

    Every entry has exactly one ``outcome``, so the rows sum to the ledger total.
    """
    months = with_prior_year(ytd_months(run_time))
    exclusion_reason = (
        F.when(F.isnull("channel") | ~F.col("channel").isin(*CHANNELS), "other_channel")
        .when(F.isnull("sale_day"), "no_day")
        .when(~day_in_periods("sale_day", months), "outside_months")
    )
    entries = scan_table(spark, source, "premium_entries").withColumns(
        {"excluded": exclusion_reason, "mon": day_key_to_month_key("sale_day")}
    )
    outcome_expr = f"coalesce(excluded, IF({build_kpi_predicate(STANDARD_PREMIUM)}, 'reported', 'beyond_limit'))"
    return (
        aggregate_premiums(entries, *CHANNEL_TEAM_KEYS, "agntnum", "mon", "excluded")
        .groupBy("branch", F.expr(f"{outcome_expr} AS outcome"))
        .agg(
            tally("entries").alias("entries"),
            total("gmbf").alias("gmbf"),
            total("bzbf").alias("bzbf"),
        )
    )


def snapshot_roster_audit(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Reconcile each monthly snapshot with the roster's agents in service at month start.

    Supervisor counts come from the snapshot and opening headcount from the roster, so their ratio
    is only reliable when the two agree. ``surplus_rows`` counts duplicate snapshot rows for an agent.
    """
    months = history_months(run_time)
    snapshot_agents = scan_table(spark, source, "agent_history").filter(
        in_periods("mon", months)
    )
    roster_agents = get_agents_at_month_start(
        scan_table(spark, source, "agents"), months
    )
    return (
        snapshot_agents.selectExpr("mon", "agntnum", "false AS on_roster")
        .union(roster_agents.selectExpr("mon", "agntnum", "true"))
        .filter("agntnum IS NOT NULL")
        .groupBy("mon", "agntnum")
        .agg(
            F.bool_or("on_roster").alias("serves"),
            count_where("NOT on_roster").alias("listings"),
        )
        .groupBy("mon")
        .agg(
            count_where("serves AND listings > 0").alias("in_both"),
            count_where("listings = 0").alias("roster_only"),
            count_where("NOT serves").alias("snapshot_only"),
            tally("listings - 1", where="listings > 1").alias("surplus_rows"),
        )
    )


def namesake_unit_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find display name collisions that cause rollups to merge distinct departments or teams."""
    totals = aggregate_premiums(
        scan_table(spark, source, "premium_entries"), *TEAM_CODE_COLUMNS
    )
    levels_expr = (
        f"stack(2, {quoted(DEPARTMENT)}, '', '', {quoted(TEAM)}, teamname, teamnum)"
    )
    return (
        add_display_names(totals, *read_lookups(spark, source))
        .selectExpr(
            "* EXCEPT (teamname, teamnum)",
            f"{levels_expr} AS (series, teamname, teamnum)",
        )
        .groupBy("series", "branch_name", "area_name", "partname", "teamname")
        .agg(
            F.count_distinct(F.struct(*TEAM_CODE_COLUMNS)).alias("units"),
            total("gmbf").alias("gmbf"),
        )
        .filter("units > 1")
    )


def visit_year_filter_audit(
    spark: SparkSession, source: Source, pattern: str = VISIT_PATTERN
) -> DataFrame:
    """Count each report's log lines by where ``pattern`` matched: timestamp, report ID or elsewhere.

    Only timestamp matches are visits in that year; the rest inflate the report directory's counts.
    """
    return (
        filter_lines(scan_table(spark, source, "visit_log"), pattern)
        .withColumn("after_id", extract_remaining_fields("line"))
        .withColumn(
            "dated",
            matches(extract_first_field(extract_remaining_fields("after_id")), pattern),
        )
        .withColumn("named", matches(extract_first_field("line"), pattern))
        .groupBy(extract_report_id("line").alias("report_id"))
        .agg(
            F.count("*").alias("matched"),
            count_where("dated").alias("in_time"),
            count_where("dated IS NOT TRUE AND named").alias("in_id"),
        )
        .withColumn("elsewhere", F.expr("matched - in_time - in_id"))
    )
