"""Streaming jobs for the premium ledger. Each returns its table after processing the feed."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.config import (
    CHANNEL_TEAM_KEYS,
    DEFAULT_RUN_TIME,
    PREMIUM_KPIS,
    PREMIUM_LIMIT,
    TIER_FLOORS,
    ProductionKpi,
)
from fieldtally.functions.amounts import count_where, tally, total
from fieldtally.functions.dates import in_periods, is_valid_day, day_key_to_month_key
from fieldtally.operators.kpi_rows import (
    to_slice_rows,
    in_slices,
    is_base_row,
    get_slice_periods,
    find_affected_slices,
)
from fieldtally.operators.naming import (
    add_leader_names,
    resolve_location_names,
    require_unique_codes,
)
from fieldtally.operators.production import (
    get_all_monthly_entries,
    filter_channels,
    build_premium_predicate,
    aggregate_premiums,
)
from fieldtally.operators.yoy import yoy_compare
from fieldtally.periods import history_months, to_month_key, with_prior_year, ytd_months
from fieldtally.plans.kpi.store import PREMIUM_ROWS, kpi_table, replace_slice
from fieldtally.sources.files import Folder
from fieldtally.sources.period_table import PeriodTable
from fieldtally.sources.schemas import (
    METRIC_DECIMAL,
    INT,
    LONG,
    LOOKUP_KEYS,
    TEAM_FIELDS,
    TEXT,
    TIME,
    build_schema,
)
from fieldtally.sources.scratch import materialize, new_scratch_path, scratch_scope
from fieldtally.sources.tables import Source, scan_table
from fieldtally.streaming.feeds import Feed
from fieldtally.streaming.totals import RunningTotals

_PREMIUM_FIELDS = build_schema(entries=LONG, gmbf=METRIC_DECIMAL, bzbf=METRIC_DECIMAL)
_PREMIUM_AGGREGATIONS = dict.fromkeys(_PREMIUM_FIELDS.names, "sum")

DAILY_PREMIUM_SCHEMA = build_schema(
    *TEAM_FIELDS,
    *build_schema(sale_day=INT),
    *_PREMIUM_FIELDS,
    last_posted=TIME,
    mon=INT,
)
TIER_COUNTS_SCHEMA = build_schema(
    channel=TEXT, branch=TEXT, mon=INT, tier=INT, n_agents=LONG
)
TEAM_SUMS_SCHEMA = build_schema(*TEAM_FIELDS, *_PREMIUM_FIELDS, period=INT)

_AGENT_MONTH_KEYS = (*CHANNEL_TEAM_KEYS, "agntnum", "mon")

# By default Spark only injects a runtime Bloom filter if the filtered side of the join is very
# large and the other side's files are small.
_BLOOM_FILTER_CONF = {
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1tb",
}
# Retracting duplicates is only cheaper while they are rare and their ids do not saturate the
# 1 MB Bloom filter.
_MAX_DUPLICATE_RATIO = 0.1
_MAX_DUPLICATE_IDS = 2_000_000


def get_daily_premium_table(spark: SparkSession, target: str) -> RunningTotals:
    table = PeriodTable(spark, target, DAILY_PREMIUM_SCHEMA, "mon")
    return RunningTotals(table, {**_PREMIUM_AGGREGATIONS, "last_posted": "max"})


def get_tier_count_table(spark: SparkSession, target: str) -> RunningTotals:
    return RunningTotals(
        PeriodTable(spark, target, TIER_COUNTS_SCHEMA), {"n_agents": "sum"}
    )


def stream_daily_team_premium(
    spark: SparkSession, source: Source, target: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Maintain daily premium totals per team, deduplicating entries however late they are resent."""
    target = target or new_scratch_path(spark, "daily-premium")
    daily_totals = get_daily_premium_table(spark, target)

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            entries = _with_dedup_weights(materialize(updates))
            metrics = entries.groupBy(*CHANNEL_TEAM_KEYS, "sale_day").agg(
                tally("times").alias("entries"),
                total("gmbf * times").alias("gmbf"),
                total("bzbf * times").alias("bzbf"),
                F.max("posted_at").alias("last_posted"),
            )
            # Invalid dates go to month 0, so data entry errors cannot inflate the partition count.
            month = F.when(
                is_valid_day("sale_day"), day_key_to_month_key("sale_day")
            ).otherwise(0)
            daily_totals.add(
                metrics.filter("entries > 0").withColumn("mon", month), batch_id
            )

    dated_entries = filter_channels(feed.read(spark, source, "premium_entries")).filter(
        "sale_day IS NOT NULL"
    )
    resent = (
        dated_entries.groupBy("entry_id")
        .agg(F.count("*").alias("arrivals"))
        .filter("arrivals > 1")
    )
    arrived = dated_entries.drop("policy_no", "agntnum").withColumn("times", F.lit(1))
    feed.run(
        resent.unionByName(arrived, allowMissingColumns=True), process_batch, target
    )
    return daily_totals.read().drop("mon")


def _with_dedup_weights(updates: DataFrame) -> DataFrame:
    """Return rows whose ``times`` weights sum to 1 for a new entry and 0 for one seen before.

    Most entries arrive only once, so this avoids shuffling the batch by entry id. Every row is
    counted, rows of resent entries are retracted, and the new entries among them are added back.
    ``posted_at`` needs no retraction because a duplicate has the same value as its original.
    Falls back to aggregating by entry id if there are many duplicates, an id is null, or rows
    with the same id differ.
    """
    counts = updates.agg(
        F.count("times"), F.count("arrivals"), count_where("entry_id IS NULL")
    )
    n_rows, n_duplicate_ids, n_null_ids = counts.first()
    if n_null_ids or n_duplicate_ids > min(
        _MAX_DUPLICATE_RATIO * n_rows, _MAX_DUPLICATE_IDS
    ):
        return _first_arrivals(updates)
    arrived = updates.filter("arrivals IS NULL").drop("arrivals")
    if not n_duplicate_ids:
        return arrived
    resent = updates.filter("arrivals > 1").select("entry_id", "arrivals")
    duplicates = materialize(_copies_of(resent, arrived))
    if duplicates.count() > n_duplicate_ids:
        return _first_arrivals(updates)
    retractions = duplicates.drop("arrivals").withColumn("times", -F.col("times"))
    return arrived.unionByName(retractions).unionByName(_first_arrivals(duplicates))


def _copies_of(resent: DataFrame, arrived: DataFrame) -> DataFrame:
    """Return the distinct rows of the ``resent`` entries, with their row counts in ``times``.

    The set of resent ids grows with the batch, so it is not broadcast. A fixed-size Bloom filter
    drops nearly all other rows at scan time. The settings only affect the stream's own session.
    """
    for key, value in _BLOOM_FILTER_CONF.items():
        arrived.sparkSession.conf.set(key, value)
    row_counts = arrived.groupBy(arrived.drop("times").columns).agg(
        F.sum("times").alias("times")
    )
    return row_counts.join(resent.hint("merge"), "entry_id")


def _first_arrivals(updates: DataFrame) -> DataFrame:
    """Return one row per new entry, i.e. one whose ``arrivals`` so far are all in this batch.

    The arrival count is the only streaming state per entry, and is omitted from the batch when
    it is 1. ``dropDuplicates`` would send all of an entry's duplicates to one task, whereas these
    aggregations combine them map-side before the shuffle.
    """
    value_columns = updates.drop("entry_id", "arrivals", "times").columns
    weight = F.expr("int(coalesce(max(arrivals), 1) = sum(times)) AS times")
    entries = updates.groupBy("entry_id").agg(
        weight, *(F.max(name).alias(name) for name in value_columns)
    )
    return entries.filter("times = 1")


def stream_monthly_tier_counts(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    target: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Maintain monthly tier counts per branch. Reversals can move agents to a lower tier.

    Agent totals are held in Spark's state store. Each batch contains the updated totals and the
    entries that changed them, so its cost does not depend on the history. The table stores all
    months; the result covers January of the prior year through the month of ``run_time``.
    """
    target = target or new_scratch_path(spark, "tier-counts")
    counts = get_tier_count_table(spark, target)
    entries = get_all_monthly_entries(feed.read(spark, source, "premium_entries"))
    totals = aggregate_premiums(entries, *_AGENT_MONTH_KEYS).drop("gmbf")
    changes = entries.selectExpr(*_AGENT_MONTH_KEYS, "coalesce(bzbf, 0) AS added")
    updates = totals.unionByName(changes, allowMissingColumns=True)
    feed.run(
        updates,
        lambda batch, batch_id: counts.add(_compute_tier_deltas(batch), batch_id),
        target,
    )
    return counts.read().filter(in_periods("mon", history_months(run_time)))


def _compute_tier_deltas(updates: DataFrame) -> DataFrame:
    """Compute each tier count's delta: agents in the tier after the batch minus those before it."""
    agent_totals = updates.groupBy(*_AGENT_MONTH_KEYS).agg(
        F.expr("max(bzbf) AS now"),
        F.expr(
            "IF(max(entries) > count(added), max(bzbf) - sum(added), NULL) AS before"
        ),
    )

    def count_in_tier(tier: int, premium_column: str) -> str:
        return (
            f"count_if({build_premium_predicate(tier, PREMIUM_LIMIT, premium_column)})"
        )

    deltas_sql = ", ".join(
        f"{t}, {count_in_tier(t, 'now')} - {count_in_tier(t, 'before')}"
        for t in TIER_FLOORS
    )
    branch_deltas = agent_totals.groupBy("channel", "branch", "mon").agg(
        F.expr(f"map({deltas_sql}) AS moves")
    )
    return branch_deltas.selectExpr(
        "channel", "branch", "mon", "explode(moves) AS (tier, n_agents)"
    )


def stream_kpi_slice_upsert(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    target: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Upsert the year's premium slices into the KPI table, restating months for late entries.

    The premium bounds apply to an agent's monthly total, so agent totals are held in Spark's state
    store. Each batch applies its deltas to the team sums and rewrites the affected slices from
    them; the files of other KPIs are untouched. Sums are stored for all months, and a month is
    published at the first job start or batch after it begins. A new target is initialised with
    the base rows of ``kpi_store``. Placeholders and higher-level rollups are left to
    ``kpi_derived_rebuild``.
    """
    table = kpi_table(spark, target)
    table.start_from(
        lambda: scan_table(spark, source, "kpi_store").filter(is_base_row())
    )
    writer = _PremiumSliceWriter(table, source)
    clock = feed.clock(run_time)

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            batch_time = clock()
            deltas = materialize(_compute_team_deltas(updates))
            writer.open_months(batch_time)
            writer.sums.add(deltas, batch_id)
            writer.restate(deltas, ytd_months(batch_time), batch_time)

    writer.open_months(run_time)
    entries = get_all_monthly_entries(feed.read(spark, source, "premium_entries"))
    changes = entries.selectExpr(
        *_AGENT_MONTH_KEYS, "gmbf AS added_gmbf", "bzbf AS added_bzbf"
    )
    updates = aggregate_premiums(entries, *_AGENT_MONTH_KEYS).unionByName(
        changes, allowMissingColumns=True
    )
    feed.run(updates, process_batch, table.path)
    return table.read()


def _compute_team_deltas(updates: DataFrame) -> DataFrame:
    """Compute each team's deltas: its agents' in-bounds premiums after the batch minus before it."""
    amount_columns = [kpi.amount for kpi in PREMIUM_KPIS]
    agent_totals = updates.groupBy(*_AGENT_MONTH_KEYS).agg(
        count_where("entries IS NULL").alias("entries"),
        *(F.max(name).alias(f"{name}_now") for name in amount_columns),
        *(
            (F.max(name) - total(f"added_{name}")).alias(f"{name}_before")
            for name in amount_columns
        ),
    )

    def sum_in_bounds(kpi: ProductionKpi, suffix: str) -> Column:
        within_bounds = build_premium_predicate(
            kpi.floor, kpi.ceiling, f"bzbf_{suffix}"
        )
        return total(f"{kpi.amount}_{suffix}", where=within_bounds)

    return agent_totals.groupBy(*CHANNEL_TEAM_KEYS, F.col("mon").alias("period")).agg(
        tally("entries").alias("entries"),
        *(
            (sum_in_bounds(kpi, "now") - sum_in_bounds(kpi, "before")).alias(kpi.amount)
            for kpi in PREMIUM_KPIS
        ),
    )


class _PremiumSliceWriter:
    """Writes the premium slices of a KPI table from team sums stored alongside it."""

    _LAST_OPENED = "_last_opened_month"

    def __init__(self, table: PeriodTable, source: Source):
        self._table = table
        self._source = source
        self._checked_files = None
        sums_table = PeriodTable(
            table.spark, f"{table.path}/_team_sums", TEAM_SUMS_SCHEMA, "period"
        )
        self.sums = RunningTotals(sums_table, _PREMIUM_AGGREGATIONS)

    def open_months(self, run_time: datetime) -> None:
        """Publish the months that have begun since the last opened month."""
        folder = Folder(self._table.spark, self._table.path)
        last_opened = (
            int(folder.read_text(self._LAST_OPENED))
            if folder.has(self._LAST_OPENED)
            else 0
        )
        if last_opened != to_month_key(run_time):
            months = [month for month in ytd_months(run_time) if month > last_opened]
            self.restate(
                self.sums.table.read(with_prior_year(months)), months, run_time
            )
            folder.replace_text(self._LAST_OPENED, str(to_month_key(run_time)))

    def restate(
        self, sales: DataFrame, months: Sequence[int], run_time: datetime
    ) -> None:
        """Rewrite the slices in ``months`` that are affected by ``sales``."""
        if not (slices := find_affected_slices(sales, months, PREMIUM_KPIS)):
            return
        (agents, branches, areas), months = self._lookups(), get_slice_periods(slices)
        metrics = yoy_compare(
            self.sums.read(with_prior_year(months)),
            CHANNEL_TEAM_KEYS,
            months,
            amounts={kpi.key: kpi.amount for kpi in PREMIUM_KPIS},
            unpaired_if_null=CHANNEL_TEAM_KEYS,
        )
        enriched = resolve_location_names(
            add_leader_names(metrics, agents), branches, areas
        )
        with self._table.change() as draft:
            rows = to_slice_rows(enriched, slices, run_time)
            replace_slice(draft, rows, in_slices(slices), months, PREMIUM_ROWS)

    def _lookups(self) -> list[DataFrame]:
        """Read the current lookup tables, revalidating key uniqueness only if their files changed."""
        lookups = [
            scan_table(self._table.spark, self._source, name) for name in LOOKUP_KEYS
        ]
        files = [sorted(lookup.inputFiles()) for lookup in lookups]
        if files != self._checked_files:
            require_unique_codes(
                **dict(zip(LOOKUP_KEYS.values(), lookups, strict=True))
            )
            self._checked_files = files
        return lookups
