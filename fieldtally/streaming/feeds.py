"""Read streaming file sources and process them in micro-batches."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from time import monotonic

from pyspark.sql import DataFrame, SparkSession

from fieldtally.sources.database import Database
from fieldtally.sources.schemas import TABLE_SCHEMAS
from fieldtally.sources.tables import Source, resolve_table_source, table_path

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
# State is never evicted, so store it on disk with RocksDB rather than on the executor heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Feed:
    """A table's streaming file source and its trigger settings.

    ``path`` defaults to the table's path in the source directory, and ``format`` is ``parquet``
    or, for the log, ``text``. A job stops once it has caught up, unless ``interval`` (such as
    ``"5 minutes"``) sets a processing-time trigger. Each micro-batch is limited to ``max_files``
    if set, otherwise to roughly ``max_bytes``; remaining files are deferred to the next batch.
    """

    path: str | None = None
    format: str = "parquet"
    interval: str | None = None
    max_files: int | None = None
    max_bytes: int = 8 * 2**30

    def read(self, spark: SparkSession, source: Source, table: str) -> DataFrame:
        origin = resolve_table_source(source, table)
        if self.path is None and isinstance(origin, Database | Mapping):
            raise ValueError(
                f"name the folder in which {table} files arrive: Feed(path=...)"
            )
        # Use a glob so the default path can match either a single file or a directory.
        path = self.path or table_path(origin, f"{{{table}}}")
        if self.max_files is None:
            reader = spark.readStream.option("maxBytesPerTrigger", self.max_bytes)
        else:
            reader = spark.readStream.option("maxFilesPerTrigger", self.max_files)
        # By default Spark skips files that arrive with a timestamp more than a week old.
        reader = reader.option("maxFileAge", "36500d")
        if self.format == "text":
            return reader.text(path, lineSep="\n").toDF(*TABLE_SCHEMAS[table].names)
        return reader.format(self.format).schema(TABLE_SCHEMAS[table]).load(path)

    def clock(self, start: datetime) -> Callable[[], datetime]:
        """Return a clock that advances from ``start`` if ``interval`` is set, else stays fixed."""
        timer_start = monotonic()
        return lambda: start + timedelta(
            seconds=monotonic() - timer_start if self.interval else 0
        )

    def run(
        self,
        stream_df: DataFrame,
        on_batch: Callable[[DataFrame, int], None],
        target: str,
    ) -> None:
        """Call ``on_batch`` for each micro-batch, resuming from the checkpoint under ``target``.

        A restart may replay the last batch with the same ID, so ``on_batch`` must be idempotent.
        """
        spark = stream_df.sparkSession
        aqe_conf = {_AQE_ENABLED_KEY: spark.conf.get(_AQE_ENABLED_KEY)}
        state_conf = {
            key: spark.conf.get(key, default)
            for key, default in _STATE_STORE_CONF.items()
        }

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Spark disables AQE for stateful streams. Work downstream of the stateful operator is
            # ordinary batch processing, which needs AQE to split skewed joins and size its files.
            with _settings(batch_df.sparkSession, aqe_conf):
                on_batch(batch_df, batch_id)

        writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _settings(spark, state_conf):
            query = writer.trigger(**trigger).start(
                checkpointLocation=f"{target}/_progress"
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply Spark ``settings``. A streaming query copies them when it starts."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    changed_keys = [key for key in settings if settings[key] != original_conf[key]]
    for key in changed_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in changed_keys:
            if original_conf[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_conf[key])
