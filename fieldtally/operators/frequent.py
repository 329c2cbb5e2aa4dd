"""Find heavy hitters in one pass, without shuffling the long tail of rare keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketches are first merged in this many groups, so that no single task receives all of them.
_MERGE_GROUPS = 256
# A sketch with n counters has an error below 3.5 / n of the total row count.
_COUNTERS_PER_HEAVY_HITTER = 10
# Lower the threshold slightly to avoid false negatives at the boundary.
_THRESHOLD_FACTOR = 0.9


def find_frequent_keys(df: DataFrame, keys: Sequence[str], share: float) -> DataFrame:
    """Find the string ``keys`` that account for at least ``share`` of the ``total`` row count.

    There are no false negatives. ``occurrences`` has an error of up to ``share / 2`` of the total,
    so keys with a frequency of at least ``share / 2`` may also be returned.
    """
    max_keys = math.ceil(1 / share)
    counters = max_keys * _COUNTERS_PER_HEAVY_HITTER
    sketch = (
        df.select(
            F.to_json(F.array(*keys)).alias("key"), F.spark_partition_id().alias("part")
        )
        .groupBy(F.col("part") % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(key, {counters}) AS top"),
            F.count("*").alias("n"),
        )
        # Spark fails when combining zero sketches; a constant key yields no group on empty input.
        .groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(top, {counters}) AS top"),
            F.sum("n").alias("total"),
        )
    )
    return (
        sketch.selectExpr(
            f"inline(approx_top_k_estimate(top, {2 * max_keys}))", "total"
        )
        .filter(f"count >= {share * _THRESHOLD_FACTOR:.12f} * total")
        .selectExpr(
            "from_json(item, 'array<string>') AS key", "count AS occurrences", "total"
        )
        .selectExpr(
            *(f"key[{n}] AS {name}" for n, name in enumerate(keys)),
            "occurrences",
            "total",
        )
    )
