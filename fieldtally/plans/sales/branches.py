"""Area- and branch-level premium reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.config import (
    CHANNEL_TEAM_KEYS,
    DEFAULT_RUN_TIME,
    EVENING_LAG_DAYS,
    PREMIUM_KPIS,
    STANDARD_PREMIUM,
    TEAM_CODE_COLUMNS,
    TIER_KPIS,
)
from fieldtally.functions.amounts import count_where, growth, ratio, tally, total
from fieldtally.functions.dates import timestamp_to_day_key, next_month
from fieldtally.functions.literals import explode_numbers
from fieldtally.functions.sketches import build_distinct_sketch, estimate_distinct_count
from fieldtally.operators.production import (
    PREMIUM_COLUMNS,
    aggregate_agent_periods,
    build_premium_predicate,
    get_monthly_entries,
    aggregate_premiums,
    compute_production_yoy,
)
from fieldtally.operators.yoy import yoy_compare
from fieldtally.periods import to_month_key, with_prior_year, ytd_days, ytd_months
from fieldtally.plans.inputs import read_agent_entries, reported_entries
from fieldtally.sources.tables import Source, scan_table


def daily_premium_yoy_series(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compare each branch's daily premiums and active agents year over year, for the year to date.

    The KPI table only stores these metrics for a single day.
    """
    days = ytd_days(run_time)
    active_kpi = TIER_KPIS[0]
    totals = aggregate_agent_periods(scan_table(spark, source, "premium_entries"), days)
    keys = ("channel", "branch")
    return compute_production_yoy(
        totals, days, [*PREMIUM_KPIS, active_kpi], keys, null_safe=True
    ).selectExpr(
        *keys,
        "kpi_mon AS kpi_day",
        *PREMIUM_COLUMNS,
        f"{active_kpi.key}_this AS active_this",
        f"{active_kpi.key}_last AS active_last",
    )


def branch_month_to_date_pace(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compare each branch's month-to-date standard premium with the same days of the prior year.

    The KPI table compares the partial month with the full prior-year month, which understates
    growth. ``projected`` extrapolates the month-end total from the prior year's pace. As in the
    KPI, agents whose total for the date range is outside the premium limit are excluded.
    """
    months = [to_month_key(run_time)]
    entries = get_monthly_entries(
        scan_table(spark, source, "premium_entries"), with_prior_year(months)
    )
    totals = entries.groupBy(
        *CHANNEL_TEAM_KEYS, "agntnum", F.col("mon").alias("period")
    ).agg(
        total("bzbf", where=f"sale_day % 100 <= {run_time.day}").alias("so_far"),
        total("bzbf").alias("month"),
    )
    bounds = STANDARD_PREMIUM.floor, STANDARD_PREMIUM.ceiling
    amounts = {
        column: f"IF({build_premium_predicate(*bounds, column)}, {column}, NULL)"
        for column in ("so_far", "month")
    }
    keys = ["channel", "branch"]
    return yoy_compare(totals, keys, months, amounts).select(
        *keys,
        F.col("kpi_mon").alias("mon"),
        "so_far_this",
        "so_far_last",
        "month_last",
        growth("so_far_this", "so_far_last").alias("growth"),
        (ratio("so_far_this", "so_far_last") * F.col("month_last")).alias("projected"),
    )


def area_premium_year_to_date(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compare each area's year-to-date standard premium with the prior year, as of each month."""
    area_keys = ("channel", "branch", "aracde")
    return (
        aggregate_premiums(reported_entries(spark, source, run_time), *area_keys, "mon")
        .withColumnRenamed("mon", "sold")
        .withColumn("mon", explode_numbers(ytd_months(run_time)))
        .groupBy(*area_keys, "mon")
        .agg(
            total("bzbf", where="sold = mon").alias("month_bzbf"),
            total("bzbf", where="sold <= mon AND sold div 100 = mon div 100").alias(
                "ytd_this"
            ),
            total("bzbf", where="sold <= mon - 100").alias("ytd_last"),
        )
        .withColumn("growth", growth("ytd_this", "ytd_last"))
    )


def premium_growth_bridge(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Break down each branch's year-over-year change in standard premium by agent activity.

    Prior-year premium plus ``started``, ``stopped``, ``grown`` and ``shrunk`` equals this year's.
    """
    agent_yoy = yoy_compare(
        reported_entries(spark, source, run_time).withColumnRenamed("mon", "period"),
        ["channel", "branch", "agntnum"],
        ytd_months(run_time),
        amounts={"bzbf": "bzbf"},
        counts={"entries": "1"},
    )
    delta = "bzbf_this - bzbf_last"
    in_both_years = "entries_this > 0 AND entries_last > 0"
    return agent_yoy.groupBy("channel", "branch", F.col("kpi_mon").alias("mon")).agg(
        total("bzbf_last").alias("bzbf_last"),
        total(delta, where="entries_last = 0").alias("started"),
        total(delta, where="entries_this = 0").alias("stopped"),
        total(delta, where=f"{in_both_years} AND {delta} > 0").alias("grown"),
        total(delta, where=f"{in_both_years} AND {delta} < 0").alias("shrunk"),
        total("bzbf_this").alias("bzbf_this"),
    )


def premium_by_grade(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Aggregate each branch's monthly standard premium by the agent's grade as of the sale month.

    The as-of join reduces sales and snapshots to monthly rows, unions them and forward-fills the
    grade per agent, so each entry matches at most one snapshot.
    """
    sales = aggregate_premiums(
        reported_entries(spark, source, run_time), "agntnum", "branch", "mon"
    )
    grades = (
        scan_table(spark, source, "agent_history")
        .filter(
            f"agntnum IS NOT NULL AND agtype IS NOT NULL AND mon <= {to_month_key(run_time)}"
        )
        .select("agntnum", "mon", "agtype")
        .distinct()
    )
    # Within a month, grades sort descending with sales last, so sales get the smallest grade.
    agent_window = Window.partitionBy("agntnum").orderBy(
        "mon", F.desc_nulls_last("agtype")
    )
    fill_window = agent_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        sales.unionByName(grades, allowMissingColumns=True)
        .withColumn("agtype", F.last("agtype", ignorenulls=True).over(fill_window))
        .filter("entries IS NOT NULL")
        .groupBy("branch", "mon", "agtype")
        .agg(
            tally("entries").alias("entries"),
            F.count("agntnum").alias("sellers"),
            total("bzbf").alias("bzbf"),
        )
    )


def late_posting_impact(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    lag_days: int = EVENING_LAG_DAYS,
) -> DataFrame:
    """Aggregate premium posted too late for the scheduled refreshes, by branch and month.

    An entry is ``late`` if posted after the evening runs stop refreshing its month. It is also
    ``missed`` if posted in a later year, when the daytime runs no longer cover that month either.
    """
    return (
        reported_entries(spark, source, run_time)
        .withColumn(
            "late",
            timestamp_to_day_key("posted_at") > next_month("mon") * 100 + lag_days,
        )
        .withColumn("missed", F.expr("late AND year(posted_at) > mon div 100"))
        .groupBy("channel", "branch", "mon")
        .agg(
            F.count("*").alias("entries"),
            total("bzbf").alias("bzbf"),
            count_where("late").alias("late_entries"),
            total("bzbf", where="late").alias("late_bzbf"),
            count_where("missed").alias("missed_entries"),
            total("bzbf", where="missed").alias("missed_bzbf"),
        )
    )


def approx_selling_agents_rollup(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Estimate distinct selling agents per year at team, department, area, branch and company level.

    Distinct counts are not additive because agents move between teams. Instead, one sketch is
    built per team and year, and the sketches are merged for the higher levels.
    """
    team_sketches = (
        read_agent_entries(spark, source, run_time)
        .selectExpr("int(mon div 100) AS sale_year", *TEAM_CODE_COLUMNS, "agntnum")
        # Spark uses sort-based aggregation for many sketches, so deduplicate with a hash aggregate first.
        .distinct()
        .groupBy("sale_year", *TEAM_CODE_COLUMNS)
        .agg(build_distinct_sketch("agntnum").alias("sketch"))
    )
    grouping_sets = [
        ["sale_year", *TEAM_CODE_COLUMNS[:depth]]
        for depth in range(len(TEAM_CODE_COLUMNS) + 1)
    ]
    rollup = team_sketches.groupingSets(
        grouping_sets, "sale_year", *TEAM_CODE_COLUMNS
    ).agg(
        F.expr(f"{len(TEAM_CODE_COLUMNS)} - bit_count(grouping_id()) AS depth"),
        estimate_distinct_count("sketch").alias("sellers"),
    )
    return rollup.selectExpr(
        "sale_year",
        "array('company', 'branch', 'area', 'department', 'team')[depth] AS level",
        *(
            f"IF(depth > {i}, {column}, '') AS {column}"
            for i, column in enumerate(TEAM_CODE_COLUMNS)
        ),
        "sellers",
    )
