"""Sessionization and report-to-report transitions.

The log can be heavily skewed: one login, such as a wallboard, may produce a large share of the
visits and never go idle. No operator here therefore sorts all of a viewer's visits in one task.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fieldtally.functions.dates import to_wall_clock_seconds

# A session ends after more than this many seconds of inactivity.
SESSION_GAP = 1800
# Size of the independently sorted time buckets, as a multiple of the session gap.
_GAPS_PER_BUCKET = 8
# Sessionization uses larger buckets so that few sessions fall near a bucket boundary.
_GAPS_PER_SESSION_BUCKET = 48


def count_report_transitions(visits: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Count direct transitions from report ``src`` to a different report ``dst`` as ``weight``.

    Visits in the same second are ordered by report id. Each viewer's visits are bucketed by time;
    those at the end of a bucket are replicated into the next, where they act only as predecessors.
    """
    bucket_seconds = gap * _GAPS_PER_BUCKET
    window = Window.partitionBy("viewer", "stretch").orderBy("clock", "dst")
    buckets_sql = (
        f"sequence(clock div {bucket_seconds}, (clock + {gap}) div {bucket_seconds})"
    )
    return (
        visits.select(
            "viewer", to_wall_clock_seconds("visit_time").alias("clock"), "report_id"
        )
        .withColumnRenamed("report_id", "dst")
        .distinct()
        .withColumn("stretch", F.explode(F.expr(buckets_sql)))
        .withColumns(
            {"src": F.lag("dst").over(window), "before": F.lag("clock").over(window)}
        )
        .filter(
            f"stretch = clock div {bucket_seconds} AND clock - before <= {gap} AND src != dst"
        )
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight"))
    )


def build_visit_spans(visits: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Pre-aggregate visits into one span per viewer, report and time slot of ``gap`` seconds.

    A viewer's visits within a slot always belong to the same session.
    """
    return (
        visits.groupBy("viewer", "report_id", _to_time_slot("visit_time", gap))
        .agg(
            F.min("visit_time").alias("session_start"),
            F.max("visit_time").alias("session_end"),
            F.count("*").alias("visits"),
        )
        .drop("slot")
    )


def compute_session_bounds(spans: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return the ``earliest`` and ``latest`` span time per viewer and slot, padded by ``gap``."""
    return (
        spans.groupBy("viewer", _to_time_slot("session_start", gap))
        .agg(
            F.expr(f"min(session_start) - INTERVAL {gap} SECONDS AS earliest"),
            F.expr(f"max(session_end) + INTERVAL {gap} SECONDS AS latest"),
        )
        .drop("slot")
    )


def build_partial_sessions(spans: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Sessionize ``spans`` within each time bucket (one day for a 30-minute gap).

    A partial session has one row per report and a totals row with a null report id. ``is_whole`` is
    true if it cannot extend into another bucket; :func:`assign_sessions` merges the others.
    An input span with a null report id is a previously computed session. It adds no visits, but
    links the spans that fall within it in every bucket it covers.

    Buckets are range-partitioned, so the output can be written by time without another shuffle.
    """
    bucket_seconds = gap * _GAPS_PER_SESSION_BUCKET

    def to_bucket(time_col: str, offset_seconds: int = 0) -> Column:
        return F.floor(
            (to_wall_clock_seconds(time_col) + offset_seconds) / bucket_seconds
        )

    last_bucket = F.when(F.isnull("report_id"), to_bucket("ends")).otherwise(
        to_bucket("starts")
    )
    bucketed_spans = (
        spans.withColumnsRenamed({"session_start": "starts", "session_end": "ends"})
        .withColumn("stretch", F.explode(F.sequence(to_bucket("starts"), last_bucket)))
        .repartitionByRange("stretch", "viewer")
    )
    window = Window.partitionBy("stretch", "viewer").orderBy("starts")
    session_spans = _with_session_start(bucketed_spans, window, gap).filter(
        "report_id IS NOT NULL"
    )
    is_complete = to_bucket("session_start", -gap) == to_bucket("session_end", gap)
    return _aggregate_partial_sessions(session_spans).withColumn(
        "is_whole", is_complete
    )


def _aggregate_partial_sessions(spans: DataFrame) -> DataFrame:
    """Count the ``visits`` and ``reports`` of each partial session, per report and in total.

    Grouping sets would trigger another shuffle, whereas a window only sorts within partitions.
    """
    window = Window.partitionBy("stretch", "viewer", "session_start").orderBy(
        "report_id"
    )
    session_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    report_frame = window.rangeBetween(Window.currentRow, Window.currentRow)
    window_cols = {
        "session_end": F.max("ends").over(session_frame),
        "all_visits": F.sum("visits").over(session_frame),
        "report_visits": F.sum("visits").over(report_frame),
        "reports_so_far": F.dense_rank().over(window),
        "next_report": F.lead("report_id").over(window),
    }
    report_and_totals_sql = """
        stack(2, report_id, report_visits, 1, NULL, all_visits, reports_so_far)
        AS (report_id, visits, reports)"""
    return (
        spans.withColumns(window_cols)
        .filter("next_report IS DISTINCT FROM report_id")
        .selectExpr(
            "viewer",
            "session_start",
            "session_end",
            "next_report",
            report_and_totals_sql,
        )
        # Keep the totals row only for a partial session's last report, where the counts are final.
        .filter("report_id IS NOT NULL OR next_report IS NULL")
        .drop("next_report")
    )


def assign_sessions(spans: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Set each row's ``session_start`` and ``session_end`` to the bounds of its full session.

    A row is a visit span or part of a previously computed session. Rows that start in the same slot
    of ``gap`` seconds always share a session, so only the slots are sorted: at most 48 per viewer
    and day for a 30-minute gap, regardless of the number of visits.
    """
    slot_keys = ["viewer", "slot"]
    bound_cols = ["session_start", "session_end"]
    slotted = spans.select("*", _to_time_slot("session_start", gap))
    viewer_window = Window.partitionBy("viewer").orderBy("slot")
    session_window = Window.partitionBy("viewer", "session_start")
    slot_bounds = slotted.groupBy(*slot_keys).agg(
        F.min("session_start").alias("starts"), F.max("session_end").alias("ends")
    )
    session_slots = _with_session_start(slot_bounds, viewer_window, gap)
    sessions = session_slots.withColumn(
        "session_end", F.max("ends").over(session_window)
    )
    # Use a sort-merge join: both sides grow with the log, so neither should be broadcast.
    joined = slotted.drop(*bound_cols).join(
        sessions.select(*slot_keys, *bound_cols).hint("merge"), slot_keys
    )
    return joined.drop("slot")


def _with_session_start(df: DataFrame, window: WindowSpec, gap: int) -> DataFrame:
    """Add ``session_start`` to rows that each cover the interval from ``starts`` to ``ends``."""
    max_prior_end = F.max("ends").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = F.expr(
        f"IF(starts <= reached + INTERVAL {gap} SECONDS, NULL, starts)"
    )
    session_start = F.max(new_session_start).over(window)
    return df.withColumn("reached", max_prior_end).withColumn(
        "session_start", session_start
    )


def _to_time_slot(time_col: str, gap: int) -> Column:
    return F.floor(to_wall_clock_seconds(time_col) / gap).alias("slot")
