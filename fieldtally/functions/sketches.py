"""Mergeable HyperLogLog sketches for distinct counts: at most 8 KB each, with about 1% error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOG2_BUCKETS = 13


def build_distinct_sketch(column: str) -> Column:
    """Aggregate non-null strings into a sketch, hashing first as sketches skip empty strings."""
    return F.hll_sketch_agg(F.xxhash64(column), _LOG2_BUCKETS)


def estimate_distinct_count(sketch: str) -> Column:
    """Merge sketches and estimate the distinct count of their union."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))
