"""Versioned Parquet tables with atomic overwrite of period partitions.

Spark's partition overwrite is not atomic, cannot read the partition it replaces, and leaves a
partition unchanged when its new result is empty. Instead, every write goes to a new directory, and
a small version file then lists the directories that make up the table::

    <table>/_data/load=5f3a.../section=derived/kpi_mon=201611/part-*.parquet
    <table>/_versions/0000000007.json

A job that stops before committing its version file leaves the table unchanged. Files are never
deleted, so in-flight reads are unaffected by a commit. Because the data directory includes
superseded rows, it is hidden: tools that scan the table root fail instead of double-counting.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from functools import reduce
from posixpath import basename
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldtally.functions.dates import in_periods
from fieldtally.sources.files import Folder
from fieldtally.sources.schemas import TEXT, conform_to_schema, build_schema

_NOTICE_FILE_NAME = "NOT_PLAIN_PARQUET.txt"
_NOTICE_TEXT = (
    "The last file in _versions names the folders that hold the current rows.\n"
)
# Above this many paths Spark launches a listing job, which only pays off for far larger counts.
_PARALLEL_LISTING_THRESHOLD = 32

Periods = Collection[int] | None
Sections = Collection[str] | None


class ConcurrentModificationError(RuntimeError):
    """Raised when a commit is rejected because another job modified the table first."""


@dataclass(frozen=True)
class PeriodTable:
    """A versioned table, optionally partitioned by the integer column ``period_column``.

    ``section`` is a SQL expression that assigns each row a simple name to partition by. Sections
    are stored in separate files, so one can be replaced without rewriting the others.
    """

    spark: SparkSession
    path: str
    schema: StructType
    period_column: str | None = None
    section: str | None = None

    def current(self) -> "Version":
        """Return the latest committed version, or version 0 if the table was never written."""
        versions_dir = self._versions()
        # Version numbers are contiguous, so exponential search finds the latest without a listing.
        upper_bound = 1
        while versions_dir.has(_version_file_name(upper_bound)):
            upper_bound *= 2
        candidates = range(1, upper_bound)
        latest = bisect_left(
            candidates, True, key=lambda n: not versions_dir.has(_version_file_name(n))
        )
        if not latest:
            return Version(self)
        return Version(
            self, **json.loads(versions_dir.read_text(_version_file_name(latest)))
        )

    def read(self, periods: Periods = None, sections: Sections = None) -> DataFrame:
        return self.current().read(periods, sections)

    def read_existing(self) -> DataFrame:
        """Read all rows, raising if the table was never written (for example, a wrong path)."""
        version = self.current()
        if not version.number:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return version.read()

    @contextmanager
    def change(self) -> Iterator["Version"]:
        """Yield a draft of the next version and commit its changes if the block succeeds."""
        draft = self.current()
        initial_state = (dict(draft.folders), draft.last_batch)
        yield draft
        if draft.number == 0 or (draft.folders, draft.last_batch) != initial_state:
            self._publish(draft)

    def start_from(self, read_source: Callable[[], DataFrame]) -> "PeriodTable":
        """Seed the table if it was never written. ``read_source`` is called only in that case."""
        with self.change() as draft:
            if not draft.number:
                draft.add(copied=read_source())
        return self

    def append_rows(self, df: DataFrame) -> None:
        with self.change() as draft:
            draft.add(df)

    def replace(self, df: DataFrame, periods: Periods = None) -> DataFrame:
        """Overwrite the given periods (default: all) with ``df`` and return the written rows."""
        with self.change() as draft:
            draft.drop(periods)
            added_periods = draft.add(df)
            if periods is not None and not added_periods.issubset(periods):
                raise ValueError(
                    f"rows outside the replaced periods: {added_periods - set(periods)}"
                )
        return draft.read(periods)

    def unused_folders(self) -> list[str]:
        """List data directories not in the latest version, for cleanup while no job is running."""
        referenced = self.current().folders
        unused = []
        pending = self._folders_below("_data", 1)
        while pending:
            folder = pending.pop()
            partitions = [
                child
                for child in self._folders_below(folder, 1)
                if "=" in basename(child)
            ]
            pending += partitions
            if not partitions and folder not in referenced:
                unused.append(f"{self.path}/{folder}")
        return sorted(unused)

    def _split_by(self) -> list[str]:
        return [
            name for name in (self.section and "section", self.period_column) if name
        ]

    def _folders_below(self, root: str, depth: int) -> list[str]:
        if not depth:
            return [root]
        names = Folder(self.spark, f"{self.path}/{root}").names()
        return [
            leaf
            for name in names
            for leaf in self._folders_below(f"{root}/{name}", depth - 1)
        ]

    def _versions(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_versions")

    def _publish(self, draft: "Version") -> None:
        number = draft.number + 1
        manifest = {
            "number": number,
            "folders": draft.folders,
            "last_batch": draft.last_batch,
        }
        if number == 1:
            with suppress(FileExistsError):
                Folder(self.spark, self.path).create_text(
                    _NOTICE_FILE_NAME, _NOTICE_TEXT
                )
        try:
            self._versions().create_text(
                _version_file_name(number), json.dumps(manifest, indent=1)
            )
        except FileExistsError as error:
            raise ConcurrentModificationError(
                f"{self.path} has a version {number} already"
            ) from error


@dataclass
class Version:
    """A table snapshot: its data directories, their periods and the last micro-batch ID."""

    table: PeriodTable
    number: int = 0
    folders: dict[str, int | None] = field(default_factory=dict)
    last_batch: int = -1

    @property
    def periods(self) -> list[int]:
        return sorted(
            {period for period in self.folders.values() if period is not None}
        )

    def read(self, periods: Periods = None, sections: Sections = None) -> DataFrame:
        """Read the given periods and sections (default: all), isolated from later changes."""
        return self.scan(self._folders_of(periods, sections))

    def scan(self, folders: Collection[str]) -> DataFrame:
        """Read the given data directories of the table."""
        table = self.table
        if not folders:
            null_columns = (
                F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema
            )
            return table.spark.range(0).select(*null_columns).limit(0)
        schema = build_schema(*table.schema, load=TEXT, section=TEXT)
        reader = table.spark.read.schema(schema).option(
            "basePath", f"{table.path}/_data"
        )
        paths = [f"{table.path}/{folder}" for folder in folders]
        num_scans = (
            2
            if _PARALLEL_LISTING_THRESHOLD
            < len(paths)
            <= 2 * _PARALLEL_LISTING_THRESHOLD
            else 1
        )
        scans = (reader.parquet(*paths[i::num_scans]) for i in range(num_scans))
        return conform_to_schema(reduce(DataFrame.union, scans), table.schema)

    def periods_with(self, df: DataFrame) -> list[int]:
        """Return the table's periods that also appear in ``df``."""
        period_column = self.table.period_column
        periods_df = (
            df.filter(in_periods(period_column, self.periods))
            .select(period_column)
            .distinct()
        )
        return sorted(period for (period,) in periods_df.collect())

    def drop(self, periods: Periods = None, sections: Sections = None) -> None:
        """Drop the given periods and sections (default: all). This only changes metadata."""
        for folder in self._folders_of(periods, sections):
            del self.folders[folder]

    def take(self, periods: Periods = None, sections: Sections = None) -> DataFrame:
        """Like :meth:`drop`, but return the dropped rows so they can be updated and re-added."""
        dropped_df = self.read(periods, sections)
        self.drop(periods, sections)
        return dropped_df

    def add(
        self, df: DataFrame | None = None, copied: DataFrame | None = None
    ) -> set[int]:
        """Write ``df`` and ``copied`` to this version and return the periods written.

        ``df`` holds computed rows with arbitrary partitioning, so it is first rebalanced by period,
        which splits large periods across tasks. ``copied`` skips the shuffle: use it for rows read
        directly from files or already clustered by period, which produce well-sized files.
        """
        schema = self.table.schema
        period_column = self.table.period_column
        dfs = [] if copied is None else [conform_to_schema(copied, schema)]
        if df is not None:
            conformed_df = conform_to_schema(df, schema)
            dfs.append(
                conformed_df.hint("rebalance", period_column)
                if period_column
                else conformed_df
            )
        new_folders = self._write(reduce(DataFrame.union, dfs))
        self.folders.update(new_folders)
        return set(new_folders.values())

    def claim_batch(self, batch_id: int) -> bool:
        """Record a micro-batch ID in this version. Return False if it was already recorded."""
        if batch_id < self.last_batch:
            raise ValueError(
                f"{self.table.path} holds batch {self.last_batch} but was sent batch {batch_id}: "
                "the stream's saved progress does not belong to this table"
            )
        is_new = batch_id > self.last_batch
        self.last_batch = batch_id
        return is_new

    def _folders_of(self, periods: Periods, sections: Sections) -> list[str]:
        return [
            folder
            for folder, period in self.folders.items()
            if periods is None or period in periods
            if sections is None or parse_section(folder) in sections
        ]

    def _write(self, df: DataFrame) -> Mapping[str, int | None]:
        table = self.table
        load_dir = f"_data/load={uuid4().hex}"
        if table.section:
            df = df.withColumn("section", F.expr(table.section))
        df.write.partitionBy(table._split_by()).parquet(f"{table.path}/{load_dir}")
        folders = table._folders_below(load_dir, len(table._split_by()))
        if table.period_column is None:
            return dict.fromkeys(folders)
        partition_values = [folder.rpartition("=")[2] for folder in folders]
        if not all(value.lstrip("-").isdigit() for value in partition_values):
            raise ValueError(
                f"{table.period_column} must not be null in rows for {table.path}"
            )
        return dict(zip(folders, map(int, partition_values), strict=True))


def _version_file_name(number: int) -> str:
    return f"{number:010d}.json"


def parse_section(folder: str) -> str:
    return folder.split("/section=")[1].partition("/")[0]
