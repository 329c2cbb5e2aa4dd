"""Order-dependent operators that avoid sorting a large group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.functions.dates import to_month_index
from fieldtally.sources.scratch import materialize

# Maximum number of rows in a group that is sorted by a single task.
MAX_WINDOW_ROWS = 500_000


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies the group limit before the shuffle, so a large group shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def aggregate_consecutive_months(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate rows into runs of consecutive months (gaps and islands).

    The input must be unique per key and ``mon``. The output includes ``first_mon``, ``final_mon``
    and ``months``. Group size is bounded by the number of calendar months.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("mon"))
    return (
        df.withColumn("run", to_month_index("mon") - row_number)
        .groupBy(*keys, "run")
        .agg(
            F.min("mon").alias("first_mon"),
            F.max("mon").alias("final_mon"),
            F.count("*").cast("int").alias("months"),
            *aggregates,
        )
        .drop("run")
    )


def add_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, Column],
    block: Column,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add three per-group sum columns for each of ``values``, which must be non-null.

    ``<name>_tied`` sums the rows tied with the current row in ``order``, ``<name>_so_far`` is the
    running sum including ties, and ``<name>_overall`` is the group total. Groups larger than
    ``max_window_rows`` are split into blocks that are summed in parallel; ``block`` must be a
    monotonically non-decreasing expression over the ``order`` columns.
    """
    group_key = F.struct(*keys)
    large_group_sizes = (
        df.groupBy(*keys).count().filter(F.col("count") > max_window_rows)
    )
    large_groups = materialize(large_group_sizes.select(group_key.alias("_group")))
    if large_groups.isEmpty():
        return _add_sums_by_window(df, keys, order, values)

    keyed_df = df.withColumn("_group", group_key)
    small_df = _add_sums_by_window(
        keyed_df.join(large_groups, "_group", "anti"), keys, order, values
    )
    large_df = _add_sums_by_block(
        keyed_df.join(large_groups, "_group", "semi"), order, values, block
    )
    return small_df.unionByName(large_df).drop("_group")


def _add_sums_by_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    frames = {
        "tied": window.rangeBetween(Window.currentRow, Window.currentRow),
        "so_far": window.rangeBetween(Window.unboundedPreceding, Window.currentRow),
        "overall": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{name}_{suffix}": F.sum(value).over(frame)
            for suffix, frame in frames.items()
            for name, value in values.items()
        }
    )


def _add_sums_by_block(
    df: DataFrame, order: Sequence[str], values: Mapping[str, Column], block: Column
) -> DataFrame:
    """Add two-level prefix sums: the running sum within a block plus all preceding block totals."""
    tied_sums = materialize(
        df.groupBy(
            "_group", block.alias("_block"), F.struct(*order).alias("_step")
        ).agg(*(F.sum(value).alias(name) for name, value in values.items()))
    )
    group_window = Window.partitionBy("_group")
    preceding_blocks = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_offsets = (
        tied_sums.groupBy("_group", "_block")
        .agg(*(F.sum(name).alias(name) for name in values))
        .select(
            "_group",
            "_block",
            *(
                F.sum(name).over(preceding_blocks).alias(f"{name}_before")
                for name in values
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_overall")
                for name in values
            ),
        )
    )
    block_window = Window.partitionBy("_group", "_block").orderBy("_step")
    running_sums = {
        n: F.zeroifnull(f"{n}_before") + F.sum(n).over(block_window) for n in values
    }
    sums = tied_sums.join(block_offsets, ["_group", "_block"]).select(
        "_group",
        "_step",
        *(F.col(name).alias(f"{name}_tied") for name in values),
        *(running_sums[name].alias(f"{name}_so_far") for name in values),
        *(f"{name}_overall" for name in values),
    )
    return (
        df.withColumn("_step", F.struct(*order))
        .join(sums, ["_group", "_step"])
        .drop("_step")
    )
