"""Read-only reports on the stored KPI table: completeness, reconciliation and refresh previews."""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.config import (
    ALL_KPIS,
    DEFAULT_RUN_TIME,
    GROSS_PREMIUM,
    STANDARD_PREMIUM,
    TIER_KPIS,
    UNIT_NAME_COLUMNS,
    Kpi,
)
from fieldtally.functions.amounts import AMOUNT_TYPE, count_where, growth, total
from fieldtally.functions.dates import in_periods, is_monthly
from fieldtally.functions.literals import explode_records, timestamp_ntz_literal, quoted
from fieldtally.operators.kpi_rows import Slice, is_base_row, build_kpi_slices
from fieldtally.operators.rollup import derived_rows, fill_headless
from fieldtally.periods import (
    to_day_key,
    morning_run_time,
    get_refresh_months,
    ytd_months,
)
from fieldtally.plans.kpi.measures import compute_slices
from fieldtally.sources.tables import Source, scan_table


def kpi_slice_coverage(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    run_start: datetime | None = None,
) -> DataFrame:
    """Report the status of each slice that the run starting at ``run_start`` is expected to write.

    ``status`` is missing, mixed (rows from several writes), stale or fresh. ``run_start`` defaults
    to the morning run of the same day.
    """
    run_start = run_start or morning_run_time(run_time)
    periods = [*get_refresh_months(run_start), to_day_key(run_start)]
    keys = ["category", "kpi_name", "kpi_mon"]
    expected_slices = spark.range(1, numPartitions=1).select(
        explode_records(
            (kpi_slice._asdict() for kpi_slice in build_kpi_slices(periods)),
            "category string, kpi_name string, kpi_mon int",
        )
    )
    rows_per_write = (
        _read_stored_base_rows(spark, source)
        .filter(in_periods("kpi_mon", periods))
        .groupBy(*keys, "processing_time")
        .agg(F.count("*").alias("written"))
    )
    slice_stats = rows_per_write.groupBy(*keys).agg(
        F.sum("written").alias("n_rows"),
        F.count("*").alias("n_stamps"),
        F.max("processing_time").alias("last_stamp"),
    )
    status = (
        F.when(F.col("n_rows") == 0, "missing")
        .when(F.col("n_stamps") > 1, "mixed")
        .when(F.col("last_stamp") < timestamp_ntz_literal(run_start), "stale")
        .otherwise("fresh")
    )
    coverage = expected_slices.join(slice_stats, keys, "left").fillna(
        0, ["n_rows", "n_stamps"]
    )
    return coverage.withColumn("status", status)


def kpi_rollup_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each slice's stored totals and roll-ups with those recomputed from base rows."""
    stored = scan_table(spark, source, "kpi_store")
    expected = derived_rows(
        fill_headless(stored.filter(is_base_row())), DEFAULT_RUN_TIME
    )
    return (
        diff_kpi_values(stored.filter(~is_base_row()), expected)
        .groupBy(*Slice._fields)
        .agg(
            count_where("outcome = 'unchanged'").alias("matching"),
            count_where("outcome = 'changed'").alias("differing"),
            count_where("outcome = 'added'").alias("missing"),
            count_where("outcome = 'removed'").alias("orphaned"),
        )
    )


def kpi_restatement_diff(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Preview a daytime refresh: count the team values it would add, remove or change by branch."""
    months = ytd_months(run_time)
    published = _read_stored_base_rows(spark, source).filter(
        in_periods("kpi_mon", months)
    )
    recomputed = compute_slices(spark, source, build_kpi_slices(months), run_time)
    outcomes = ("added", "removed", "changed", "unchanged")
    return (
        diff_kpi_values(fill_headless(published), fill_headless(recomputed))
        .groupBy("category", "branch", "kpi_name", "kpi_mon")
        .agg(
            *(
                count_where(f"outcome = '{outcome}'").alias(outcome)
                for outcome in outcomes
            ),
            total("this_delta").alias("this_delta"),
        )
    )


def diff_kpi_values(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per slice and unit with its ``outcome``: added, removed, changed or unchanged.

    The table has no unique key, so rows are summed per slice and unit. Negating the old values
    makes the diff a single aggregation, which matches null names without a null-safe join.
    """
    keys = (*Slice._fields, *UNIT_NAME_COLUMNS)
    signed_values = new_df.selectExpr(
        *keys, "true AS is_new", "this_mon", "last_mon"
    ).union(old_df.selectExpr(*keys, "false", "-this_mon", "-last_mon"))
    deltas = signed_values.groupBy(*keys).agg(
        F.bool_and("is_new").alias("only_new"),
        F.bool_or("is_new").alias("any_new"),
        total("this_mon").alias("this_delta"),
        total("last_mon").alias("last_delta"),
    )
    outcome_sql = """
        CASE WHEN only_new THEN 'added'
             WHEN NOT any_new THEN 'removed'
             WHEN this_delta != 0 OR last_delta != 0 THEN 'changed'
             ELSE 'unchanged'
        END"""
    return deltas.selectExpr(
        *keys, f"{outcome_sql} AS outcome", "this_delta", "last_delta"
    )


def kpi_prior_year_check(spark: SparkSession, source: Source) -> DataFrame:
    """Find prior-year comparison values that differ from what was published for that month.

    Refreshes recompute the comparison values but never the months of earlier years, so
    late-arriving entries cause drift. A slice is compared only if it is stored for both months; a
    branch present in only one of them counts as 0 in the other.
    """
    monthly_rows = _read_stored_base_rows(spark, source).filter(is_monthly("kpi_mon"))
    keys = ["category", "branch", "kpi_name"]
    aligned_values = monthly_rows.selectExpr(
        *keys,
        """stack(2, kpi_mon, coalesce(last_mon, 0), NULL,
                    kpi_mon + 100, NULL, coalesce(this_mon, 0)) AS (kpi_mon, quoted, published)""",
    )
    value_cols = ("published", "quoted")
    window = Window.partitionBy("category", "kpi_name", "kpi_mon")
    return (
        aligned_values.groupBy(*keys, "kpi_mon")
        .agg(*(F.sum(col).cast(AMOUNT_TYPE).alias(col) for col in value_cols))
        .withColumn(
            "stored_twice",
            F.least(*(F.count(col).over(window) for col in value_cols)) > 0,
        )
        .withColumns({col: F.zeroifnull(col) for col in value_cols})
        .filter("stored_twice AND published != quoted")
        .drop("stored_twice")
        .withColumn("drift", F.expr(f"CAST(quoted - published AS {AMOUNT_TYPE})"))
    )


def kpi_tier_order_check(spark: SparkSession, source: Source) -> DataFrame:
    """Find stored teams with invalid tier counts: more agents in a tier than in the one below."""
    keys = ("category", *UNIT_NAME_COLUMNS, "kpi_mon")
    adjacent_tiers = [
        f"{quoted(lower.label)}, {quoted(higher.label)}, {lower.key}, {higher.key}"
        for lower, higher in pairwise(TIER_KPIS)
    ]
    stack_sql = f"stack({len(adjacent_tiers)}, {', '.join(adjacent_tiers)})"
    return (
        _read_stored_base_rows(spark, source)
        .filter(F.col("kpi_name").isin(*(kpi.label for kpi in TIER_KPIS)))
        .groupBy(*keys)
        .agg(*(_kpi_sum(kpi, "this_mon").alias(kpi.key) for kpi in TIER_KPIS))
        .selectExpr(
            *keys, f"{stack_sql} AS (lower_kpi, higher_kpi, lower_value, higher_value)"
        )
        .filter("higher_value > lower_value")
    )


def branch_kpi_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return all twelve KPIs plus gross and standard premium growth per branch and month."""
    return (
        _read_stored_base_rows(spark, source)
        .filter(is_monthly("kpi_mon"))
        .groupBy("branch", "kpi_mon")
        .agg(
            *(_kpi_sum(kpi, "this_mon").alias(kpi.key) for kpi in ALL_KPIS),
            _kpi_sum(GROSS_PREMIUM, "last_mon").alias("gross_last"),
            _kpi_sum(STANDARD_PREMIUM, "last_mon").alias("standard_last"),
        )
        .withColumn("gross_growth", growth(GROSS_PREMIUM.key, "gross_last"))
        .withColumn("standard_growth", growth(STANDARD_PREMIUM.key, "standard_last"))
        .drop("gross_last", "standard_last")
    )


def _read_stored_base_rows(spark: SparkSession, source: Source) -> DataFrame:
    return scan_table(spark, source, "kpi_store").filter(is_base_row())


def _kpi_sum(kpi: Kpi, value_col: str) -> Column:
    """Sum ``value_col`` for one KPI, treating nulls as 0; return null if the KPI has no rows."""
    sum_sql = (
        f"sum(coalesce({value_col}, 0)) FILTER (WHERE kpi_name = {quoted(kpi.label)})"
    )
    return F.expr(f"CAST({sum_sql} AS {AMOUNT_TYPE})")
