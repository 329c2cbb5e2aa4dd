"""Streaming jobs for the access log. Each returns its table after processing the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.config import VISIT_PATTERN
from fieldtally.functions.amounts import count_where
from fieldtally.functions.dates import timestamp_to_month_key
from fieldtally.operators.directory import join_visit_counts
from fieldtally.operators.sessions import (
    SESSION_GAP,
    assign_sessions,
    build_partial_sessions,
    compute_session_bounds,
    build_visit_spans,
)
from fieldtally.operators.visits import (
    parse_identified_visits,
    visit_counts,
    parse_valid_visits,
)
from fieldtally.sources.period_table import PeriodTable
from fieldtally.sources.schemas import INT, LONG, TEXT, TIME, build_schema
from fieldtally.sources.scratch import materialize, new_scratch_path, scratch_scope
from fieldtally.sources.tables import Source, scan_table
from fieldtally.streaming.feeds import Feed
from fieldtally.streaming.totals import RunningTotals

VISIT_COUNTS_SCHEMA = build_schema(report_id=TEXT, visits=LONG)
HOURLY_TRAFFIC_SCHEMA = build_schema(
    hour_start=TIME, report_id=TEXT, visits=LONG, anonymous=LONG, mon=INT
)
# Each session has a summary row with a null report id, plus one detail row per report. The detail
# rows are used to recount distinct reports when a late event merges two sessions. Sessions are
# partitioned by month; those that span a month boundary go to _CROSS_MONTH_PERIOD.
SESSIONS_SCHEMA = build_schema(
    viewer=TEXT,
    session_start=TIME,
    session_end=TIME,
    visits=LONG,
    reports=LONG,
    report_id=TEXT,
    mon=INT,
)

_CROSS_MONTH_PERIOD = 0
_SESSION_KEYS = ("viewer", "session_start", "session_end")


def get_visit_count_table(spark: SparkSession, target: str) -> RunningTotals:
    return RunningTotals(
        PeriodTable(spark, target, VISIT_COUNTS_SCHEMA), {"visits": "sum"}
    )


def get_hourly_traffic_table(spark: SparkSession, target: str) -> RunningTotals:
    table = PeriodTable(spark, target, HOURLY_TRAFFIC_SCHEMA, "mon")
    return RunningTotals(table, {"visits": "sum", "anonymous": "sum"})


def get_session_table(spark: SparkSession, target: str) -> RunningTotals:
    table = PeriodTable(spark, target, SESSIONS_SCHEMA, "mon")
    return RunningTotals(
        table, {"visits": "sum", "reports": "sum"}, exists="visits > 0"
    )


def stream_report_visit_counts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    feed: Feed = Feed(),
    pattern: str = VISIT_PATTERN,
) -> DataFrame:
    """Update visit counts incrementally, without rescanning the whole log.

    Uncatalogued ids are counted too, so a report that is catalogued later shows its full count.
    """
    target = target or new_scratch_path(spark, "visit-counts")
    counts = get_visit_count_table(spark, target)

    def process_batch(log_lines: DataFrame, batch_id: int) -> None:
        counts.add(visit_counts(log_lines, pattern), batch_id)

    feed.run(feed.read(spark, source, "visit_log"), process_batch, target)
    return join_visit_counts(scan_table(spark, source, "report_catalog"), counts.read())


def stream_hourly_report_traffic(
    spark: SparkSession, source: Source, target: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Maintain visit counts per report in hourly event-time windows."""
    target = target or new_scratch_path(spark, "hourly-traffic")
    hourly_totals = get_hourly_traffic_table(spark, target)

    def process_batch(visits: DataFrame, batch_id: int) -> None:
        traffic = (
            visits.groupBy(F.window("visit_time", "1 hour"), "report_id")
            .agg(
                F.count("*").alias("visits"),
                count_where("viewer IS NULL").alias("anonymous"),
            )
            .withColumn("hour_start", F.col("window.start"))
        )
        hourly_totals.add(
            traffic.withColumn("mon", timestamp_to_month_key("hour_start")), batch_id
        )

    feed.run(
        parse_valid_visits(feed.read(spark, source, "visit_log")).drop("params"),
        process_batch,
        target,
    )
    return hourly_totals.read().drop("mon")


def stream_viewer_sessions(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    feed: Feed = Feed(),
    gap: int = SESSION_GAP,
) -> DataFrame:
    """Maintain viewer sessions, which end after more than ``gap`` seconds of inactivity.

    A late event extends or merges adjacent sessions, which are then retracted and reinserted.
    Spark's built-in session windows would either drop late events or emit all sessions every batch.
    """
    target = target or new_scratch_path(spark, "sessions")
    sessions = get_session_table(spark, target)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            spans = materialize(build_visit_spans(batch, gap))
            affected = _find_sessions_within_gap(sessions, spans, gap)
            retractions = affected.withColumns(
                {name: -F.col(name) for name in sessions.figures}
            )
            partial_sessions = materialize(
                build_partial_sessions(affected.select(spans.columns).union(spans), gap)
            )
            complete = _with_month(partial_sessions.filter("is_whole"))
            merged = _with_month(
                _merge_sessions(partial_sessions.filter("NOT is_whole"), gap)
            )
            sessions.add(merged.unionByName(retractions), batch_id, copied=complete)

    feed.run(
        parse_identified_visits(feed.read(spark, source, "visit_log")).drop("params"),
        process_batch,
        target,
    )
    return sessions.read().filter("report_id IS NULL").drop("report_id", "mon")


def _find_sessions_within_gap(
    sessions: RunningTotals, spans: DataFrame, gap: int
) -> DataFrame:
    """Return the stored rows of sessions within ``gap`` seconds of a viewer's new visits."""
    version = sessions.table.current()
    if not version.periods:
        return version.read()
    month_starts_sql = (
        "sequence(trunc(date(earliest), 'MM'), date(latest), INTERVAL 1 MONTH)"
    )
    months = F.expr(
        f"transform({month_starts_sql}, day -> year(day) * 100 + month(day))"
    )
    bounds = materialize(
        compute_session_bounds(spans, gap)
        .withColumnRenamed("viewer", "returning")
        .withColumn(
            "filed_under", F.explode(F.array_append(months, _CROSS_MONTH_PERIOD))
        )
    )
    candidates = version.read(
        version.periods_with(bounds.withColumnRenamed("filed_under", "mon"))
    )
    is_within_gap = F.expr("""
        viewer = returning AND mon = filed_under
        AND session_end >= earliest AND session_start <= latest
    """)
    return materialize(sessions.combine(candidates.join(bounds, is_within_gap, "semi")))


def _merge_sessions(partial_sessions: DataFrame, gap: int) -> DataFrame:
    """Merge partial sessions and return the resulting summary and per-report detail rows."""
    return (
        assign_sessions(
            materialize(partial_sessions.filter("report_id IS NOT NULL")), gap
        )
        .groupBy(*_SESSION_KEYS, "report_id")
        .agg(F.sum("visits").alias("visits"))
        .groupingSets(
            [_SESSION_KEYS, [*_SESSION_KEYS, "report_id"]], *_SESSION_KEYS, "report_id"
        )
        .agg(F.sum("visits").alias("visits"), F.count("*").alias("reports"))
    )


def _with_month(sessions: DataFrame) -> DataFrame:
    start_month = timestamp_to_month_key("session_start")
    end_month = timestamp_to_month_key("session_end")
    return sessions.withColumn(
        "mon",
        F.when(start_month == end_month, start_month).otherwise(_CROSS_MONTH_PERIOD),
    )
