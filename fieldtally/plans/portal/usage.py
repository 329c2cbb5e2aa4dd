"""Report usage analytics: audience, trends and navigation patterns."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.config import (
    DEFAULT_RUN_TIME,
    FIELD_SEPARATOR,
    SECTION_RULES,
    SectionRules,
)
from fieldtally.functions.dates import in_periods, timestamp_to_month_key
from fieldtally.functions.sketches import build_distinct_sketch, estimate_distinct_count
from fieldtally.operators.cooccurrence import find_cooccurring_pairs
from fieldtally.operators.directory import deduplicate_catalog, assign_report_sections
from fieldtally.operators.frequent import find_frequent_keys
from fieldtally.operators.graph import page_rank
from fieldtally.operators.sequences import get_top_n_per_group
from fieldtally.operators.sessions import count_report_transitions
from fieldtally.operators.visits import parse_identified_visits, parse_valid_visits
from fieldtally.operators.yoy import yoy_compare
from fieldtally.periods import with_prior_year, ytd_months
from fieldtally.sources.period_table import PeriodTable
from fieldtally.sources.scratch import materialize, new_scratch_path
from fieldtally.sources.tables import Source, scan_table


def report_usage_yoy(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compare each report's monthly visits and viewers year over year to detect declining usage."""
    months = ytd_months(run_time)
    visits_per_viewer = (
        _read_visits_with_month(spark, source)
        .filter(in_periods("mon", with_prior_year(months)))
        .groupBy("report_id", "viewer", F.col("mon").alias("period"))
        .count()
    )
    count_exprs = {"visits": "count", "viewers": "int(viewer IS NOT NULL)"}
    usage = yoy_compare(visits_per_viewer, ["report_id"], months, counts=count_exprs)
    return usage.withColumnRenamed("kpi_mon", "mon")


def section_usage_monthly(
    spark: SparkSession, source: Source, rules: SectionRules = SECTION_RULES
) -> DataFrame:
    """Count visits, distinct viewers and distinct visited reports per directory section and month.

    A visit counts once in each section of its report, or under a null section if there is none.
    """
    sections = assign_report_sections(
        scan_table(spark, source, "report_catalog"), rules
    )
    return (
        _read_visits_with_month(spark, source)
        .groupBy("report_id", "viewer", "mon")
        .count()
        .join(sections, "report_id", "left")
        .groupBy("section", "mon")
        .agg(
            F.sum("count").alias("visits"),
            F.count_distinct("viewer").alias("viewers"),
            F.count_distinct("report_id").alias("reports"),
        )
    )


def top_reports_per_section(
    spark: SparkSession,
    source: Source,
    rules: SectionRules = SECTION_RULES,
    top_n: int = 5,
) -> DataFrame:
    """Return the ``top_n`` most visited reports per directory section and month."""
    catalog = scan_table(spark, source, "report_catalog")
    monthly_counts = (
        _read_visits_with_month(spark, source).groupBy("report_id", "mon").count()
    )
    section_reports = monthly_counts.join(
        assign_report_sections(catalog, rules), "report_id"
    )
    return (
        get_top_n_per_group(
            section_reports, ["section", "mon"], [F.desc("count"), "report_id"], top_n
        )
        .join(deduplicate_catalog(catalog), "report_id")
        .selectExpr("section", "mon", "place", "report_id", "title", "count AS visits")
    )


def report_coview_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Find report pairs that co-occur in at least two baskets, with one basket per viewer and day.

    A high ``jaccard`` indicates reports that are usually used together and could be linked or
    merged.
    """
    basket_key = F.concat_ws(
        FIELD_SEPARATOR, F.unix_date(F.to_date("visit_time")), "viewer"
    )
    visits = parse_identified_visits(scan_table(spark, source, "visit_log"))
    basket_items = materialize(
        visits.select(basket_key, "report_id").toDF("basket", "item").distinct()
    )
    basket_counts = basket_items.groupBy("item").count()
    return (
        find_cooccurring_pairs(basket_items)
        .join(basket_counts.toDF("item_a", "baskets_a"), "item_a")
        .join(basket_counts.toDF("item_b", "baskets_b"), "item_b")
        .selectExpr(
            "item_a AS report_a",
            "item_b AS report_b",
            "together",
            "baskets_a",
            "baskets_b",
            "together / (baskets_a + baskets_b - together) AS jaccard",
        )
    )


def report_navigation_rank(
    spark: SparkSession, source: Source, iterations: int = 20
) -> DataFrame:
    """Score reports by PageRank over report-to-report transitions.

    Unlike a visit count, the score is not inflated by a screen that reloads one report all day.
    """
    transitions = count_report_transitions(
        parse_identified_visits(scan_table(spark, source, "visit_log"))
    )
    return page_rank(transitions, iterations).withColumnRenamed("node", "report_id")


def approx_report_audience(
    spark: SparkSession, source: Source, target: str | None = None, append: bool = False
) -> DataFrame:
    """Return each report's visits and estimated distinct viewers by month, by year and overall.

    One sketch per report and month is written to ``target``, and all results are merged from the
    stored sketches. With ``append``, the source therefore only needs the log lines that earlier
    runs have not processed.
    """
    summaries = (
        _read_visits_with_month(spark, source)
        .filter("viewer IS NOT NULL")
        .groupBy("report_id", "mon")
        .agg(
            F.count("*").alias("visits"),
            build_distinct_sketch("viewer").alias("audience"),
        )
    )
    table = PeriodTable(
        spark, target or new_scratch_path(spark, "audience"), summaries.schema
    )
    if append:
        table.append_rows(summaries)
    else:
        table.replace(summaries)
    return merge_audience_sketches(table.read())


def merge_audience_sketches(summaries: DataFrame) -> DataFrame:
    """Merge monthly summaries into rows whose ``period`` is ``yyyyMM``, ``yyyy`` or ``all``."""
    periods_sql = "array(lpad(mon, 6, '0'), lpad(mon div 100, 4, '0'), 'all')"
    return (
        summaries.withColumn("period", F.explode(F.expr(periods_sql)))
        .groupBy("report_id", "period")
        .agg(
            F.sum("visits").alias("visits"),
            estimate_distinct_count("audience").alias("viewers"),
        )
    )


def approx_frequent_requests(
    spark: SparkSession, source: Source, min_share: float = 0.001
) -> DataFrame:
    """Find report and parameter combinations that account for at least ``min_share`` of visits.

    These requests are good candidates for precomputation.
    """
    requests = parse_valid_visits(scan_table(spark, source, "visit_log")).fillna(
        "", "params"
    )
    frequent_requests = find_frequent_keys(requests, ["report_id", "params"], min_share)
    return frequent_requests.withColumnsRenamed(
        {"occurrences": "visits", "total": "total_visits"}
    )


def _read_visits_with_month(spark: SparkSession, source: Source) -> DataFrame:
    visits = parse_valid_visits(scan_table(spark, source, "visit_log"))
    return visits.withColumn("mon", timestamp_to_month_key("visit_time"))
