"""Test that streaming results are consistent across micro-batch splits, restarts and replays."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fieldtally import queries
from fieldtally.sources.period_table import PeriodTable
from fieldtally.sources.schemas import INT, LONG, build_schema
from fieldtally.streaming.feeds import Feed
from fieldtally.streaming.ledger import get_daily_premium_table
from fieldtally.streaming.portal import get_session_table
from fieldtally.streaming.totals import RunningTotals
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_entry,
    log,
    collect_row_counts,
    write_rows,
    write_source,
)

pytestmark = pytest.mark.side_by_side

SOURCE_TABLE_BY_STREAM = {
    "stream_daily_team_premium": "premium_entries",
    "stream_monthly_tier_counts": "premium_entries",
    "stream_kpi_slice_upsert": "premium_entries",
    "stream_report_visit_counts": "visit_log",
    "stream_hourly_report_traffic": "visit_log",
    "stream_viewer_sessions": "visit_log",
}


class FailingFeed(Feed):
    """Feed that fails after writing the second micro-batch but before its checkpoint commit."""

    def run(self, stream_df, process_batch, target):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped by the test")

        super().run(stream_df, process_then_fail, target)


def write_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


@pytest.mark.parametrize(("name", "table"), SOURCE_TABLE_BY_STREAM.items())
def test_restart_counts_records_exactly_once(spark, odd_source, tmp_path, name, table):
    job = getattr(queries, name)
    rows = generate_edge_case_tables()[table]
    input_dir = tmp_path / "inbox"
    target = str(tmp_path / "target")
    for part in range(2):
        write_rows(input_dir / f"{part}.parquet", table, rows[part::3])
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job(
            spark,
            odd_source,
            target=target,
            feed=FailingFeed(str(input_dir), max_files=1),
        )

    write_rows(input_dir / "2.parquet", table, rows[2::3])
    result = job(
        spark, odd_source, target=target, feed=Feed(str(input_dir), max_files=1)
    )

    assert_matches_sql(result, name, odd_source)


@pytest.mark.parametrize("others", [1, 100])
def test_deduplicates_entries_at_high_and_low_duplicate_ratios(spark, tmp_path, others):
    feed = Feed(str(tmp_path / "inbox"))
    target = str(tmp_path / "target")
    large_entry = make_entry(20160105, 99_999_999_999_999)
    null_entry = make_entry(20160106, None, teamnum=None)
    negative_entry = make_entry(20160107, -3)
    new_entry = make_entry(20160105, 5)
    for i, rows in enumerate(
        [
            [large_entry] * 3 + [null_entry] * 2 + [negative_entry],
            [large_entry, negative_entry, new_entry, new_entry],
        ]
    ):
        rows += [make_entry(20160108, 1) for _ in range(others)]
        write_rows(tmp_path / "inbox" / f"{i}.parquet", "premium_entries", rows)
        result = queries.stream_daily_team_premium(spark, {}, target, feed)

    expected = [
        (20160105, "T1", 2, 100_000_000_000_004),
        (20160106, None, 1, 0),
        (20160107, "T1", 1, -3),
        (20160108, "T1", 2 * others, 2 * others),
    ]
    assert_rows(result, "sale_day teamnum entries bzbf", expected)
    assert get_daily_premium_table(spark, target).table.read().count() == 4 + 2


@pytest.mark.parametrize("entry_id", [-1, None])
def test_conflicting_rows_with_same_id_count_as_one_entry(spark, tmp_path, entry_id):
    # Synthetic data: a valid ledger has no null IDs, and only exact duplicates share an ID.
    early = datetime(2016, 1, 6)
    late = datetime(2016, 1, 9)
    rows = [
        make_entry(20160105, 7, entry_id=entry_id, posted_at=late),
        make_entry(20160106, 2, entry_id=entry_id, posted_at=early),
        *(make_entry(20160105, 1, posted_at=early) for _ in range(50)),
    ]
    result = queries.stream_daily_team_premium(
        spark, write_source(tmp_path, premium_entries=rows)
    )
    expected = [(20160105, 50, 50, early), (20160106, 1, 7, late)]
    assert_rows(result, "sale_day entries bzbf last_posted", expected)


def test_late_event_merges_sessions_across_month_boundary(spark, tmp_path):
    feed = Feed(str(tmp_path / "inbox"), "text")
    target = str(tmp_path / "target")

    def ingest_and_collect_sessions(filename: str, *lines: str) -> list[tuple]:
        write_lines(tmp_path / "inbox" / filename, *lines)
        result = queries.stream_viewer_sessions(spark, {}, target, feed)
        return sorted(
            (f"{start:%H:%M}", f"{end:%H:%M}", *counts)
            for _, start, end, *counts in result.collect()
        )

    assert ingest_and_collect_sessions(
        "early.log",
        "a##u##2016-01-31 23:30:00",
        "a##u##2016-02-01 00:30:00",
        "c##u##2016-02-01 01:00:01",
    ) == [("00:30", "00:30", 1, 1), ("01:00", "01:00", 1, 1), ("23:30", "23:30", 1, 1)]
    assert ingest_and_collect_sessions("late.log", "b##u##2016-02-01 00:00:00") == [
        ("01:00", "01:00", 1, 1),
        ("23:30", "00:30", 3, 2),
    ]
    assert ingest_and_collect_sessions("later.log", "a##u##2016-02-01 00:45:00") == [
        ("23:30", "01:00", 5, 3)
    ]


def test_late_event_is_counted_in_multi_day_session(spark, tmp_path):
    feed = Feed(str(tmp_path / "inbox"), "text")
    target = str(tmp_path / "target")
    timestamps = [
        datetime(2016, 1, 30, 12) + timedelta(minutes=30 * i) for i in range(200)
    ]
    write_lines(tmp_path / "inbox" / "first.log", *(f"a##u##{ts}" for ts in timestamps))
    queries.stream_viewer_sessions(spark, {}, target, feed)

    write_lines(tmp_path / "inbox" / "late.log", "b##u##2016-02-01 12:10:00")
    result = queries.stream_viewer_sessions(spark, {}, target, feed)
    assert collect_row_counts(result) == {
        ("u", timestamps[0], timestamps[-1], 201, 2): 1
    }


def test_sessions_around_midnight_are_independent_of_batch_boundaries(spark, tmp_path):
    # Synthetic data: visits just inside and outside the session gap, including duplicates
    # and empty report or viewer IDs.
    rng = random.Random(0)
    offsets = [
        1800 * num_gaps + delta for num_gaps in range(-3, 4) for delta in (-1, 0, 1)
    ]
    lines = [
        f"{rng.choice(['a', 'b', 'c', ''])}##{viewer}##{midnight + timedelta(seconds=offset)}"
        for viewer in ["", *range(200)]
        for midnight in (datetime(2016, 1, 31), datetime(2016, 2, 1))
        for offset in rng.choices(offsets, k=5)
    ]
    rows = log(*lines, *lines[::7], "", "a##u")
    for part in range(2):
        write_rows(tmp_path / "inbox" / f"{part}.parquet", "visit_log", rows[part::2])
    write_rows(tmp_path / "inbox" / "empty.parquet", "visit_log", [])

    feed = Feed(str(tmp_path / "inbox"), max_files=1)
    result = queries.stream_viewer_sessions(spark, {}, feed=feed)
    assert_matches_sql(
        result, "stream_viewer_sessions", write_source(tmp_path, visit_log=rows)
    )


def test_compaction_limits_parts_per_period_and_preserves_aggregates(spark, tmp_path):
    table = PeriodTable(
        spark, str(tmp_path), build_schema(mon=INT, n=LONG, top=LONG), "mon"
    )
    totals = RunningTotals(table, {"n": "sum", "top": "max"}, max_parts=3)
    for batch_id, num_months in enumerate([2, 1, 1, 2]):
        batch_df = spark.range(num_months).selectExpr(
            "id AS mon", "1 AS n", f"{batch_id} AS top"
        )
        totals.add(batch_df, batch_id)

    assert sorted(table.current().folders.values()) == [0, 0, 1, 1]
    assert set(collect_row_counts(totals.read())) == {(0, 4, 3), (1, 2, 3)}


def test_isolated_events_do_not_rewrite_existing_sessions(spark, tmp_path):
    feed = Feed(str(tmp_path / "inbox"), "text")
    target = str(tmp_path / "target")
    days = (datetime(2016, 1, 1, 12) + timedelta(days=i) for i in range(300))
    write_lines(tmp_path / "inbox" / "first.log", *(f"a##u##{day}" for day in days))
    queries.stream_viewer_sessions(spark, {}, target, feed)

    late_lines = ["a##u##2016-01-02 08:00:00", "a##u##2016-10-20 08:00:00"]
    write_lines(tmp_path / "inbox" / "second.log", *late_lines)
    assert queries.stream_viewer_sessions(spark, {}, target, feed).count() == 302
    assert get_session_table(spark, target).table.read().count() == 600 + 4


def test_restart_publishes_new_month_without_new_input(spark, tmp_path):
    source = write_source(tmp_path, premium_entries=[make_entry(20160201, 10)])
    january_df, february_df = (
        queries.stream_kpi_slice_upsert(
            spark, source, datetime(2016, month, 1), f"{tmp_path}/kpi"
        )
        for month in (1, 2)
    )
    assert january_df.isEmpty()
    assert collect_row_counts(february_df.select("kpi_mon", "this_mon")) == {
        (201602, 10): 2
    }


def test_running_job_handles_month_rollover(spark, tmp_path):
    start = datetime(2016, 1, 31)
    next_day = datetime(2016, 2, 1)
    assert Feed().clock(start)() == start
    advancing_clock = Feed(interval="1 minute").clock(start)
    time.sleep(0.01)
    assert advancing_clock() > start

    class DailyFeed(Feed):
        def clock(self, start):
            return iter([start, next_day]).__next__

    for i, day in enumerate([20160201, 20160105]):
        write_rows(
            tmp_path / "inbox" / f"{i}.parquet", "premium_entries", [make_entry(day)]
        )
        os.utime(tmp_path / "inbox" / f"{i}.parquet", (i + 1, i + 1))
    feed = DailyFeed(str(tmp_path / "inbox"), max_files=1)
    result = queries.stream_kpi_slice_upsert(
        spark, write_source(tmp_path), start, feed=feed
    )
    timestamp_counts = collect_row_counts(result.select("kpi_mon", "processing_time"))
    assert timestamp_counts == {(201601, next_day): 2, (201602, next_day): 2}


def test_job_with_trigger_interval_polls_until_stopped(spark, tmp_path):
    session = spark.newSession()
    input_dir = tmp_path / "inbox"
    target = str(tmp_path / "target")
    daily_totals = get_daily_premium_table(session, target)
    duplicate_entry = make_entry(20160105, 10)
    write_rows(input_dir / "0.parquet", "premium_entries", [duplicate_entry])

    def await_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while daily_totals.table.current().last_batch < batch_id:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        feed = Feed(str(input_dir), interval="1 second")
        future = pool.submit(
            queries.stream_daily_team_premium, session, {}, target, feed
        )
        try:
            await_batch(0)
            write_rows(
                input_dir / "_1.parquet",
                "premium_entries",
                [duplicate_entry, make_entry(20160105, 5)],
            )
            (input_dir / "_1.parquet").rename(input_dir / "1.parquet")
            await_batch(1)
        finally:
            for query in session.streams.active:
                query.processAllAvailable()
                query.stop()

    assert collect_row_counts(future.result().select("entries", "bzbf")) == {(2, 15): 1}
    assert (
        "RocksDBStateStoreProvider"
        in Path(target, "_progress", "offsets", "0").read_text()
    )
    assert "RocksDB" not in session.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
