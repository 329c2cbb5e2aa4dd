"""Ingest raw feeds into typed tables partitioned by month, quarantining invalid records.

Each job maintains two tables under its target path: ``accepted`` and ``quarantine``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.config import CHANNELS
from fieldtally.functions.dates import (
    timestamp_to_day_key,
    is_valid_day,
    day_key_to_month_key,
    timestamp_to_month_key,
)
from fieldtally.operators.visits import parse_lines
from fieldtally.sources.period_table import PeriodTable
from fieldtally.sources.schemas import (
    INT,
    LONG,
    PREMIUM_ENTRIES_SCHEMA,
    TEXT,
    TIME,
    build_schema,
)
from fieldtally.sources.scratch import materialize, new_scratch_path
from fieldtally.sources.tables import Source, scan_table

ACCEPTED_ENTRIES_SCHEMA = build_schema(
    *PREMIUM_ENTRIES_SCHEMA, copies=LONG, sale_mon=INT
)
REJECTED_ENTRIES_SCHEMA = build_schema(
    *PREMIUM_ENTRIES_SCHEMA, copies=LONG, status=TEXT
)
ACCEPTED_VISITS_SCHEMA = build_schema(
    report_id=TEXT, viewer=TEXT, visit_time=TIME, params=TEXT, mon=INT
)
REJECTED_LINES_SCHEMA = build_schema(status=TEXT, bad_line=TEXT)


def get_ledger_tables(
    spark: SparkSession, target: str
) -> tuple[PeriodTable, PeriodTable]:
    """Return the accepted and quarantine tables for ledger entries under ``target``."""
    return (
        PeriodTable(spark, f"{target}/accepted", ACCEPTED_ENTRIES_SCHEMA, "sale_mon"),
        PeriodTable(spark, f"{target}/quarantine", REJECTED_ENTRIES_SCHEMA),
    )


def get_visit_tables(
    spark: SparkSession, target: str
) -> tuple[PeriodTable, PeriodTable]:
    """Return the accepted and quarantine tables for visits under ``target``."""
    return (
        PeriodTable(spark, f"{target}/accepted", ACCEPTED_VISITS_SCHEMA, "mon"),
        PeriodTable(spark, f"{target}/quarantine", REJECTED_LINES_SCHEMA),
    )


def premium_entry_ingest(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Deduplicate and load a batch of ledger entries; return the status of all entries loaded so far.

    The load is idempotent: existing entries are skipped, so batches may overlap or be replayed.
    ``copies`` is the number of times an entry occurred in the first batch that contained it.
    """
    batch = scan_table(spark, source, "premium_entries", strict=True)
    entries = batch.withColumn("status", _entry_status())
    accepted, quarantine = get_ledger_tables(
        spark, target or new_scratch_path(spark, "ledger")
    )
    valid_entries = entries.filter("status = 'ok'").drop("status")
    _insert_new_entries(
        accepted, valid_entries.withColumn("sale_mon", day_key_to_month_key("sale_day"))
    )
    _insert_new_entries(quarantine, entries.filter("status != 'ok'"))
    return _union_accepted_and_quarantined(accepted, quarantine).select(
        "entry_id", "status", "sale_mon", "copies"
    )


def visit_log_ingest(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Parse and load the access log, returning both valid visits and malformed lines.

    Identical lines can be separate visits, so each run reloads the full log and overwrites the target.
    """
    parsed = parse_lines(scan_table(spark, source, "visit_log"))
    bad_line = F.expr("IF(status = 'ok', NULL, line)")
    lines = materialize(parsed.withColumn("bad_line", bad_line).drop("line"))
    accepted, quarantine = get_visit_tables(
        spark, target or new_scratch_path(spark, "visits")
    )
    accepted.replace(
        lines.filter("status = 'ok'").withColumn(
            "mon", timestamp_to_month_key("visit_time")
        )
    )
    quarantine.replace(
        lines.filter("status != 'ok'")
        .select(REJECTED_LINES_SCHEMA.names)
        .hint("rebalance")
    )
    loaded = _union_accepted_and_quarantined(accepted, quarantine)
    return loaded.select(
        "status", "report_id", "viewer", "visit_time", "params", "bad_line"
    )


def _entry_status() -> Column:
    """Return the first validation rule an entry fails, or ``ok``.

    Unknown teams, reversals and late postings are considered valid.
    """
    return (
        F.when(~is_valid_day("sale_day"), "bad_day")
        .when(F.col("sale_day") > timestamp_to_day_key("posted_at"), "future_day")
        .when(F.isnull("channel") | ~F.col("channel").isin(*CHANNELS), "other_channel")
        .when(F.isnull("agntnum"), "no_agent")
        .when(F.isnull("gmbf") | F.isnull("bzbf"), "no_amount")
        .otherwise("ok")
    )


def _insert_new_entries(table: PeriodTable, entries: DataFrame) -> None:
    """Deduplicate the entries and insert those not already in the table.

    Duplicates are exact copies, so grouping by all columns collapses them before the shuffle, and
    the anti join only needs to read the month partitions present in the batch.
    """
    deduplicated = entries.groupBy(*entries.columns).agg(F.count("*").alias("copies"))
    with table.change() as txn:
        months = txn.periods_with(entries) if txn.periods else None
        txn.add(deduplicated.join(txn.read(months), "entry_id", "anti"))


def _union_accepted_and_quarantined(
    accepted: PeriodTable, quarantine: PeriodTable
) -> DataFrame:
    accepted_rows = accepted.read().withColumn("status", F.lit("ok"))
    return accepted_rows.unionByName(quarantine.read(), allowMissingColumns=True)
