"""Read source tables from Parquet, JDBC or existing DataFrames."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fieldtally.sources.database import Database
from fieldtally.sources.schemas import TABLE_SCHEMAS, conform_to_schema


@dataclass(frozen=True)
class OverlaySource:
    """A source that overrides some tables of ``base`` with the DataFrames in ``tables``."""

    base: "Source"
    tables: Mapping[str, DataFrame]


# A directory containing ``<table>.parquet``, a SQL database, DataFrames by table name, or a mix.
Source = str | Database | Mapping[str, DataFrame] | OverlaySource

# Integer partition column for parallel JDBC reads of each large table.
_JDBC_PARTITION_COLUMNS = {
    "premium_entries": "entry_id",
    "agents": "hire_day",
    "agent_history": "mon",
    "kpi_store": "kpi_mon",
}


class SchemaMismatchError(ValueError):
    """Raised when a source table's columns or types differ from its declared schema."""


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir}/{table}.parquet"


def resolve_table_source(source: Source, table: str) -> Source:
    """Resolve overlays to the directory, database or mapping that provides ``table``."""
    while isinstance(source, OverlaySource):
        source = source.tables if table in source.tables else source.base
    return source


def scan_table(
    spark: SparkSession, source: Source, table: str, strict: bool = False
) -> DataFrame:
    """Read a source table with its declared schema.

    By default, missing Parquet columns are read as nulls. If ``strict``, the table must have exactly
    the declared columns and types, in any order, which requires reading every file's schema.
    """
    origin = resolve_table_source(source, table)
    if isinstance(origin, Database):
        df = origin.read(
            spark, origin.tables.get(table, table), _JDBC_PARTITION_COLUMNS.get(table)
        )
    elif isinstance(origin, Mapping):
        if table not in origin:
            raise LookupError(f"the source has no table {table}")
        df = origin[table]
    elif strict:
        df = spark.read.parquet(table_path(origin, table), mergeSchema=True)
    else:
        return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
            table_path(origin, table)
        )
    if strict:
        _validate_schema(df, table)
    return conform_to_schema(df, TABLE_SCHEMAS[table])


def _validate_schema(df: DataFrame, table: str) -> None:
    actual = {f"{column.lower()} {dtype}" for column, dtype in df.dtypes}
    expected = {
        f"{field.name} {field.dataType.simpleString()}"
        for field in TABLE_SCHEMAS[table]
    }
    if actual != expected:
        raise SchemaMismatchError(
            f"{table}: missing {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
        )
