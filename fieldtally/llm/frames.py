"""DataFrame utilities shared by the text operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.arrays import byte_lengths, slice_by_size
from fieldtally.sources.scratch import new_scratch_path

# Composite join key that handles duplicate and null IDs; only identical documents share a key.
DOC_KEY = ["doc", "variant"]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LARGEST_ID = 2**63 - 1
# Inputs with fewer bytes per core than this are repartitioned before expensive operations.
_BYTES_PER_CORE = 8 << 20


def doc_key_columns(*content_cols: Column | str) -> list[Column]:
    """Build the ``DOC_KEY`` columns: the document ID (nulls sort last) and a content hash."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LARGEST_ID)).alias("doc"),
        F.xxhash64(*(content_cols or ["text"])).alias("variant"),
    ]


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def text_to_bytes(text_col: Column | str = "text") -> Column:
    """Cast a text column to its raw bytes, treating null as empty."""
    return F.coalesce(text_col, F.lit("")).cast("binary")


def sanitize_utf8(text_col: Column | str = "text") -> Column:
    """Replace invalid UTF-8 sequences with U+FFFD, treating null as empty."""
    return F.make_valid_utf8(F.coalesce(text_col, F.lit("")))


def text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, batch_bytes: int
) -> Callable:
    """Wrap ``func`` in an Arrow UDF that passes about ``batch_bytes`` of non-null text per call."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in _slice_by_bytes(texts, batch_bytes)]
        )

    # Mark as nondeterministic so Spark never duplicates the call in filters or projections.
    return F.arrow_udf(apply_in_batches, return_type).asNondeterministic()


def rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], column: str, batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds about ``batch_bytes`` in ``column``, a non-null text column."""
    for batch in batches:
        for chunk in _slice_by_bytes(batch[column], batch_bytes):
            yield batch[chunk]


def _slice_by_bytes(texts: pa.Array, batch_bytes: int) -> Iterator[slice]:
    for chunk in slice_by_size(byte_lengths(texts), batch_bytes):
        yield chunk
        # Python workers are reused across tasks and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores; otherwise only one or two would process it."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        rows.repartition(parallelism)
        if estimated_bytes < parallelism * _BYTES_PER_CORE
        else rows
    )


def save_step(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage and read them back, so they survive executor loss.

    The step's shuffle files are cleaned up immediately because they can be as large as the corpus
    and are never read again. Parquet row groups are kept small because a row can be several
    megabytes.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    write_options = {
        "parquet.block.size": 16 << 20,
        "parquet.page.size.row.check.min": 1,
    }
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        rows.write.options(**write_options).parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_cleanup)
    return spark.read.schema(rows.schema).parquet(path)


def total(rows: DataFrame, column: Column | str) -> int:
    return rows.agg(F.sum(column)).first()[0] or 0


def compute_partition_count(total_size: int, partition_size: int) -> int:
    """Return the number of partitions needed to hold ``total_size``, with a minimum of one."""
    return max(1, -(-total_size // partition_size))
