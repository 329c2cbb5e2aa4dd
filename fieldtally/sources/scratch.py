"""Shared scratch storage for intermediate data that survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fieldtally.sources.files import Folder

_run_folder: ContextVar[str | None] = ContextVar("run_folder", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fieldtally-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{_run_folder.get() or get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch directory for the enclosed jobs and delete it on exit.

    Results are read lazily from that directory, so save them before the block ends.
    """
    run_dir = new_scratch_path(spark, "run")
    token = _run_folder.set(run_dir)
    try:
        yield
    finally:
        _run_folder.reset(token)
        Folder(spark, run_dir).remove()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage by writing it to Parquet and reading it back.

    Unlike a checkpoint, Parquet gives Spark accurate size statistics for broadcast decisions and
    allows column pruning downstream. Spark can also split a skewed key when joining a materialized
    table, which it cannot do when joining an aggregate.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
