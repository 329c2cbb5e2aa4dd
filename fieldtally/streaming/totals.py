"""Aggregate tables that are updated incrementally by each micro-batch."""

from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.sources.period_table import PeriodTable, Version
from fieldtally.sources.schemas import conform_to_schema


@dataclass(frozen=True)
class RunningTotals:
    """A table that aggregates ``figures`` by ``sum``, ``min`` or ``max``; other columns are keys.

    Late data makes nearly every batch touch old periods. Rewriting them each time would cost as
    much as rewriting the history, so a batch appends only its deltas, which are merged on read.
    A period is compacted once ``max_parts`` batches have appended to it. A batch can retract a row
    by appending its negation, provided the merged row then fails the ``exists`` predicate.
    """

    table: PeriodTable
    figures: Mapping[str, str]
    exists: str = "true"
    max_parts: int = 16

    def add(
        self, deltas: DataFrame, batch_id: int, copied: DataFrame | None = None
    ) -> None:
        """Append a batch with one row per new key. Idempotent: replaying a batch has no effect.

        ``copied`` holds additional rows of the batch, read from files already clustered by period.
        """
        with self.table.change() as draft:
            if not draft.claim_batch(batch_id):
                # Stateful operators upstream save their state only if the batch is computed.
                deltas.write.format("noop").mode("append").save()
                return
            draft.add(deltas, copied)
            if fragmented := _find_fragmented_periods(draft, self.max_parts):
                draft.add(self.combine(draft.take(fragmented)))

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Return the current aggregates, one row per key. Single-part periods need no shuffle."""
        version = self.table.current()
        fragmented = [
            p
            for p in _find_fragmented_periods(version, 2)
            if periods is None or p in periods
        ]
        combined = self.combine(version.take(fragmented))
        return version.read(periods).union(combined)

    def combine(self, partials: DataFrame) -> DataFrame:
        """Merge partial aggregates by key. ``partials`` must include all stored rows for its keys."""
        keys = [name for name in partials.columns if name not in self.figures]
        agg_exprs = (
            F.expr(f"{agg_func}({name}) AS {name}")
            for name, agg_func in self.figures.items()
        )
        return conform_to_schema(
            partials.groupBy(*keys).agg(*agg_exprs), self.table.schema
        ).filter(self.exists)


def _find_fragmented_periods(version: Version, min_parts: int) -> list[int | None]:
    part_counts = Counter(version.folders.values())
    return [period for period, count in part_counts.items() if count >= min_parts]
