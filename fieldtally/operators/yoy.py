"""Year-over-year comparison as one aggregation instead of two scans and a full join."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.amounts import tally, total
from fieldtally.functions.dates import in_periods, add_one_year

_PERIOD_PREDICATES = {"this": "period = kpi_mon", "last": "period != kpi_mon"}


def yoy_compare(
    df: DataFrame,
    keys: Sequence[str],
    periods: Collection[int],
    amounts: Mapping[str, str] | None = None,
    counts: Mapping[str, str] | None = None,
    unpaired_if_null: Sequence[str] = (),
) -> DataFrame:
    """Sum measures per key for each of ``periods`` and for the same period a year earlier.

    ``df`` holds the month or day key in ``period``. ``amounts`` and ``counts`` map a name to the
    SQL expression to sum, producing the columns ``<name>_this`` and ``<name>_last`` alongside
    ``keys`` and ``kpi_mon``. A key that has rows in only one of the two years gets 0 for the other.

    Key matching is null-safe, except for columns in ``unpaired_if_null``: two units with a null
    code are not necessarily the same unit, so each year gets a separate row.
    """
    has_null_key = " OR ".join(f"{key} IS NULL" for key in unpaired_if_null) or "false"
    aggregates = [
        agg_func(expr, where=predicate).alias(f"{name}_{suffix}")
        for agg_func, measures in ((total, amounts or {}), (tally, counts or {}))
        for name, expr in measures.items()
        for suffix, predicate in _PERIOD_PREDICATES.items()
    ]
    return (
        df.withColumn("kpi_mon", F.explode(F.array("period", add_one_year("period"))))
        .filter(in_periods("kpi_mon", periods))
        .groupBy(
            *keys,
            "kpi_mon",
            F.expr(f"IF({has_null_key}, period, 0) AS unpaired_period"),
        )
        .agg(*aggregates)
        .drop("unpaired_period")
    )
