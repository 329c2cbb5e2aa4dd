"""Test the output and idempotency of jobs that load into persistent tables."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fieldtally import queries
from fieldtally.plans.quality.ingest import get_ledger_tables, get_visit_tables
from fieldtally.sources.period_table import PeriodTable
from fieldtally.sources.schemas import PREMIUM_ENTRIES_SCHEMA
from fieldtally.sources.tables import SchemaMismatchError
from tests.support import make_agent, make_entry, log, collect_row_counts, write_source

pytestmark = pytest.mark.side_by_side


def test_ingest_deduplicates_entries_across_overlapping_batches(spark, tmp_path):
    first = make_entry(20160105, -5, teamnum=None)
    second = make_entry(20160229)
    invalid = make_entry(20160231)
    target = str(tmp_path / "ledger")
    for name, batch in {
        "a": [first, first, invalid],
        "b": [first, second, invalid],
    }.items():
        source = write_source(tmp_path / name, premium_entries=batch)
        result = queries.premium_entry_ingest(spark, source, target)

    assert sorted(collect_row_counts(result).elements()) == [
        (first["entry_id"], "ok", 201601, 2),
        (second["entry_id"], "ok", 201602, 1),
        (invalid["entry_id"], "bad_day", None, 1),
    ]
    accepted, quarantine = get_ledger_tables(spark, target)
    for stored_df, expected in (
        (accepted.read([201601]), first),
        (quarantine.read(), invalid),
    ):
        assert [
            r.asDict() for r in stored_df.select(PREMIUM_ENTRIES_SCHEMA.names).collect()
        ] == [expected]


@pytest.mark.parametrize("retyped", [False, True])
def test_ingest_rejects_batch_with_schema_mismatch(spark, tmp_path, retyped):
    source = write_source(tmp_path, premium_entries=[make_entry()])
    path = tmp_path / "premium_entries.parquet"
    modified = pq.read_table(path).drop_columns("bzbf")
    pq.write_table(
        modified.append_column("bzbf", pa.array([1.5])) if retyped else modified, path
    )
    with pytest.raises(SchemaMismatchError, match="bzbf"):
        queries.premium_entry_ingest(spark, source)


def test_log_ingest_is_idempotent_and_preserves_duplicate_lines(spark, tmp_path):
    # The malformed line is synthetic test data.
    lines = ["a####2015-12-31 23:59:59"] * 2 + [
        "b  ##u##2016-01-01 00:00:00##x##y",
        "cut##u",
    ]
    source = write_source(tmp_path, visit_log=log(*lines))
    target = str(tmp_path / "visits")
    for _ in range(2):
        result = queries.visit_log_ingest(spark, source, target)

    assert collect_row_counts(result.drop("visit_time")) == {
        ("ok", "a", None, None, None): 2,
        ("ok", "b", "u", "x##y", None): 1,
        ("short", None, None, None, "cut##u"): 1,
    }
    assert get_visit_tables(spark, target)[0].current().periods == [201512, 201601]


def test_roster_upsert_replaces_matching_keys_and_skips_other_partitions(
    spark, tmp_path
):
    history_keys = [
        (201611, "a1"),
        (201612, "a1"),
        (201612, "a1"),
        (201612, "left"),
        (201612, None),
    ]
    source = write_source(
        tmp_path,
        agents=[
            make_agent("a1", hire_day=20160101),
            make_agent("new", hire_day=20161202),
        ],
        agent_history=[
            {"mon": mon, "agntnum": agent_id, "agtype": "TR"}
            for mon, agent_id in history_keys
        ],
    )
    first_run_df, rerun_df = (
        queries.roster_snapshot_upsert(spark, source, target=str(tmp_path / "t"))
        for _ in range(2)
    )

    assert collect_row_counts(first_run_df) == collect_row_counts(rerun_df)
    assert collect_row_counts(rerun_df.select("mon", "agntnum", "agtype")) == Counter(
        [
            (201611, "a1", "TR"),
            (201612, "a1", "FA"),
            (201612, "left", "TR"),
            (201612, None, "TR"),
            (201701, "a1", "FA"),
            (201701, "new", "FA"),
        ]
    )
    (shared_file,) = set(first_run_df.inputFiles()) & set(rerun_df.inputFiles())
    assert "mon=201611" in shared_file


def test_backfill_overwrites_only_requested_months(spark, tmp_path):
    target = str(tmp_path / "backfill")
    initial_entries = [
        make_entry(20160105, 1),
        make_entry(20160205, 2),
        make_entry(20160305, 3),
    ]
    source = write_source(tmp_path, premium_entries=initial_entries)
    queries.team_premium_backfill(spark, source, target=target)

    corrected_source = write_source(
        tmp_path / "new", premium_entries=[make_entry(20160205, 20)]
    )
    result = queries.team_premium_backfill(
        spark, corrected_source, target=target, first_month=201602, last_month=201603
    )

    stored_df = PeriodTable(spark, target, result.schema, "kpi_mon").read()
    assert collect_row_counts(stored_df.select("kpi_mon", "bzbf_this")) == {
        (201601, 1): 1,
        (201602, 20): 1,
    }


def test_log_ingest_compacts_input_to_one_file_per_month(spark, tmp_path):
    lines_df = spark.range(640, numPartitions=32).selectExpr(
        "concat('r##u##2016-0', 1 + id % 4, '-01 08:00:00') AS line"
    )
    assert (
        queries.visit_log_ingest(spark, {"visit_log": lines_df}, str(tmp_path)).count()
        == 640
    )
    assert len(list((tmp_path / "accepted").rglob("*.parquet"))) == 4
