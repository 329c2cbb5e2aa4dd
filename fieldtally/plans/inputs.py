"""Input readers shared across jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fieldtally.operators.naming import require_unique_codes
from fieldtally.operators.production import get_monthly_entries
from fieldtally.periods import history_months
from fieldtally.sources.schemas import LOOKUP_KEYS
from fieldtally.sources.tables import Source, scan_table


def reported_entries(
    spark: SparkSession, source: Source, run_time: datetime
) -> DataFrame:
    """Read entries for the reported channels since January of the prior year, adding ``mon``."""
    return get_monthly_entries(
        scan_table(spark, source, "premium_entries"), history_months(run_time)
    )


def read_agent_entries(
    spark: SparkSession, source: Source, run_time: datetime
) -> DataFrame:
    """Read the reported entries that have a non-null agent number."""
    return reported_entries(spark, source, run_time).filter("agntnum IS NOT NULL")


def read_lookups(spark: SparkSession, source: Source, *tables: str) -> list[DataFrame]:
    """Read lookup tables (default: agents, branches and areas) and validate key uniqueness."""
    tables = tables or tuple(LOOKUP_KEYS)
    lookups = {LOOKUP_KEYS[name]: scan_table(spark, source, name) for name in tables}
    require_unique_codes(**lookups)
    return list(lookups.values())
