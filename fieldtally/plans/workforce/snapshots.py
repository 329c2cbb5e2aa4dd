"""Jobs that maintain the monthly agent snapshots and the assignment history derived from them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.config import DEFAULT_RUN_TIME, UNIT_NAME_COLUMNS
from fieldtally.functions.dates import is_valid_month
from fieldtally.operators.headcount import get_agents_at_month_start
from fieldtally.operators.naming import add_leader_names, require_unique_codes
from fieldtally.operators.sequences import (
    aggregate_consecutive_months,
    get_top_n_per_group,
)
from fieldtally.periods import add_months, to_month_key
from fieldtally.sources.period_table import PeriodTable
from fieldtally.sources.schemas import AGENT_HISTORY_SCHEMA
from fieldtally.sources.scratch import new_scratch_path
from fieldtally.sources.tables import Source, scan_table

_ASSIGNMENT_COLUMNS = ("agtype", *UNIT_NAME_COLUMNS)


def roster_snapshot_upsert(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    target: str | None = None,
) -> DataFrame:
    """Upsert the current and next month's snapshots from the roster, and return the full table.

    A roster row replaces all existing rows with the same month and agent. Other partitions are not
    rewritten. A new target is initialized from ``agent_history``.
    """
    table = PeriodTable(
        spark,
        target or new_scratch_path(spark, "snapshots"),
        AGENT_HISTORY_SCHEMA,
        "mon",
    )
    table.start_from(lambda: scan_table(spark, source, "agent_history"))

    agents = scan_table(spark, source, "agents")
    require_unique_codes(agntnum=agents)
    months = [to_month_key(run_time), add_months(to_month_key(run_time), 1)]
    roster_agents = get_agents_at_month_start(agents, months)
    with table.change() as txn:
        unmatched_rows = txn.take(months).join(
            roster_agents, ["mon", "agntnum"], "anti"
        )
        txn.add(
            add_leader_names(roster_agents, agents)
            .select(*unmatched_rows.columns)
            .union(unmatched_rows)
        )
    return table.read()


def agent_assignment_spells(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 table: one row per run of consecutive months in the same grade and unit.

    Multiple rows for an agent and month are deduplicated by keeping the assignment that sorts first.
    """
    history = scan_table(spark, source, "agent_history")
    valid_history = history.filter(F.col("agntnum").isNotNull() & is_valid_month("mon"))
    sort_order = [F.asc_nulls_last(column) for column in _ASSIGNMENT_COLUMNS]
    deduplicated = get_top_n_per_group(valid_history, ["agntnum", "mon"], sort_order, 1)
    intervals = (
        aggregate_consecutive_months(deduplicated, ["agntnum", *_ASSIGNMENT_COLUMNS])
        .select("agntnum", "first_mon", "final_mon", "months", *_ASSIGNMENT_COLUMNS)
        .withColumn(
            "is_current", F.col("final_mon") == valid_history.agg(F.max("mon")).scalar()
        )
    )
    return PeriodTable(
        spark, target or new_scratch_path(spark, "spells"), intervals.schema
    ).replace(intervals)
