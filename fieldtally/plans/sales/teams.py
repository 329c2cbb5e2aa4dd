"""Team-level premium reports."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.config import (
    CHANNEL_TEAM_KEYS,
    CHANNELS,
    DEFAULT_RUN_TIME,
    PREMIUM_KPIS,
    PREMIUM_LIMIT,
    TEAM_CODE_COLUMNS,
    TIER_FLOORS,
)
from fieldtally.functions.amounts import ratio, tally, total
from fieldtally.functions.dates import next_month
from fieldtally.operators.cooccurrence import build_shared_member_edges
from fieldtally.operators.graph import connected_components
from fieldtally.operators.naming import add_display_names
from fieldtally.operators.production import (
    PREMIUM_COLUMNS,
    aggregate_agent_periods,
    filter_sales_window,
    aggregate_premiums,
    compute_production_yoy,
    compute_team_kpi,
)
from fieldtally.operators.sequences import MAX_WINDOW_ROWS, add_running_sums
from fieldtally.periods import to_day_key, history_months, month_range
from fieldtally.plans.inputs import read_lookups, reported_entries
from fieldtally.sources.period_table import PeriodTable
from fieldtally.sources.scratch import materialize, new_scratch_path
from fieldtally.sources.tables import Source, scan_table


def team_display_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return the display names and entry count of every team in the ledger."""
    teams = aggregate_premiums(
        scan_table(spark, source, "premium_entries"), *TEAM_CODE_COLUMNS
    )
    with_names = add_display_names(teams, *read_lookups(spark, source))
    return with_names.select(
        *TEAM_CODE_COLUMNS,
        "branch_name",
        "area_name",
        "partname",
        "teamname",
        "entries",
    )


def team_range_production(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    start_day: int | None = None,
    end_day: int | None = None,
    channels: Sequence[str] = CHANNELS,
    floor: int = TIER_FLOORS[-1],
    ceiling: int = PREMIUM_LIMIT,
) -> DataFrame:
    """Compute team KPIs for agents whose standard premium over a date range is within the bounds.

    The range defaults to the start of the prior year through the run date.
    """
    start_day = (
        history_months(run_time)[0] * 100 + 1 if start_day is None else start_day
    )
    end_day = to_day_key(run_time) if end_day is None else end_day
    entries = scan_table(spark, source, "premium_entries")
    return compute_team_kpi(
        filter_sales_window(entries, start_day, end_day, channels), floor, ceiling
    )


def team_premium_backfill(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    target: str | None = None,
    first_month: int | None = None,
    last_month: int | None = None,
) -> DataFrame:
    """Backfill year-over-year team premiums for a month range, by default from the prior year on.

    Unlike the KPI table, team codes are matched null-safely across years. ``presence`` indicates
    which of the two years has entries. Partitions outside the range are left unchanged.
    """
    default_months = history_months(run_time)
    months = month_range(
        first_month or default_months[0], last_month or default_months[-1]
    )
    totals = aggregate_agent_periods(
        scan_table(spark, source, "premium_entries"), months
    )
    presence_expr = (
        "IF(entries_last = 0, 'this_only', IF(entries_this = 0, 'last_only', 'both'))"
    )
    team_yoy = compute_production_yoy(
        totals, months, PREMIUM_KPIS, null_safe=True
    ).selectExpr(
        *CHANNEL_TEAM_KEYS, "kpi_mon", *PREMIUM_COLUMNS, f"{presence_expr} AS presence"
    )
    table = PeriodTable(
        spark, target or new_scratch_path(spark, "backfill"), team_yoy.schema, "kpi_mon"
    )
    return table.replace(team_yoy, months)


def team_league_table(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Rank teams by standard premium within each channel, branch and month.

    Each row includes the team's premium share and previous month's rank. Window partitions with
    more than ``max_window_rows`` teams are split across tasks.
    """
    entries = reported_entries(spark, source, run_time)
    totals = aggregate_premiums(entries, *CHANNEL_TEAM_KEYS, "mon").drop(
        "entries", "gmbf"
    )
    ranked_teams = add_running_sums(
        materialize(totals),
        keys=["channel", "branch", "mon"],
        order=["bzbf"],
        values={"teams": F.lit(1), "premium": F.col("bzbf")},
        # Premiums span many orders of magnitude, so use log-scale buckets about 0.1% wide.
        block=F.expr("floor(signum(bzbf) * log1p(abs(bzbf)) * 1000)"),
        max_window_rows=max_window_rows,
    ).select(
        *totals.columns,
        F.expr("int(teams_overall - teams_so_far + 1) AS place"),
        ratio("bzbf", "premium_overall").alias("share"),
    )
    team_window = Window.partitionBy(*CHANNEL_TEAM_KEYS).orderBy("mon")
    is_consecutive_month = F.lag(next_month("mon")).over(team_window) == F.col("mon")
    previous_rank = F.when(is_consecutive_month, F.lag("place").over(team_window))
    return ranked_teams.withColumn("previous_place", previous_rank)


def premium_by_current_team(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Restate monthly premium under each agent's current team on the roster.

    This keeps transfers and leader changes from appearing as growth or decline. Agents missing
    from the roster fall back to the team recorded on the entry.
    """
    team_struct = F.struct(*TEAM_CODE_COLUMNS)
    roster = scan_table(spark, source, "agents").select(
        "agntnum", team_struct.alias("current_team")
    )
    return (
        aggregate_premiums(
            reported_entries(spark, source, run_time),
            *CHANNEL_TEAM_KEYS,
            "agntnum",
            "mon",
        )
        .withColumn("own_team", team_struct)
        .drop(*TEAM_CODE_COLUMNS)
        .join(roster, "agntnum", "left")
        .withColumn("team", F.coalesce("current_team", "own_team"))
        .select("*", "team.*")
        .groupBy(*CHANNEL_TEAM_KEYS, "mon")
        .agg(
            tally("entries").alias("entries"),
            tally("entries", where="team != own_team").alias("moved_entries"),
            total("gmbf").alias("gmbf"),
            total("bzbf").alias("bzbf"),
        )
    )


def team_lineage_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group each team's historical codes, since the code changes whenever the leader does.

    Two codes are linked if at least two agents sold under both; a single agent could just be a
    transfer. ``lineage`` is the smallest code in each connected component.
    """
    entries = scan_table(spark, source, "premium_entries")
    memberships = materialize(entries.select("teamnum", "agntnum").dropna().distinct())
    components = connected_components(
        build_shared_member_edges(memberships, "teamnum", "agntnum")
    )
    return (
        memberships.groupBy("teamnum")
        .agg(F.count("*").alias("sellers"))
        .join(components.withColumnRenamed("node", "teamnum"), "teamnum", "left")
        .selectExpr(
            "teamnum",
            "coalesce(component, teamnum) AS lineage",
            "coalesce(size, 1) AS lineage_size",
            "sellers",
        )
    )
