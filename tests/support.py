"""Helpers for building small source tables and comparing results with the reference SQL."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from fieldtally.plain_sql import plain_sql
from fieldtally.sources.schemas import TABLE_SCHEMAS

_entry_ids = count(1)


def amount(value: float | str | None) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def make_entry(
    sale_day: int | None = 20160210, bzbf: float | str | None = 100, **columns
) -> dict:
    """Build a ledger entry with a new ID for agent a1 in team T1; ``gmbf`` defaults to ``bzbf``."""
    entry_id = next(_entry_ids)
    row = {
        "entry_id": entry_id,
        "policy_no": entry_id,
        "agntnum": "a1",
        "channel": "YX",
        "branch": "B1",
        "aracde": "R1",
        "partnum": "D1",
        "teamnum": "T1",
        "sale_day": sale_day,
        "gmbf": bzbf,
        "posted_at": datetime(2016, 12, 2, 9),
        **columns,
    }
    return {**row, "gmbf": amount(row["gmbf"]), "bzbf": amount(bzbf)}


def make_agent(agntnum: str, agntname: str | None = None, **columns) -> dict:
    """Build a roster row in team T1. Without a ``hire_day``, the agent is never in service."""
    team = {
        "channel": "YX",
        "branch": "B1",
        "aracde": "R1",
        "partnum": "D1",
        "teamnum": "T1",
    }
    return {"agntnum": agntnum, "agntname": agntname, "agtype": "FA", **team, **columns}


def make_kpi_row(
    kpi_mon: int, this_mon: float | str | None = 1, last_mon=0, **columns
) -> dict:
    """Build a base KPI row holding the gross premium of one team."""
    return {
        "category": "营销",
        "series": "营业组",
        "branch": "北",
        "aracde": "城",
        "partname": "张三部",
        "teamname": "李四组",
        "kpi_name": "规模保费",
        "kpi_mon": kpi_mon,
        "this_mon": amount(this_mon),
        "last_mon": amount(last_mon),
        "processing_time": datetime(2016, 1, 1),
        **columns,
    }


def log(*lines: str) -> list[dict]:
    return [{"line": line} for line in lines]


def catalog(*lines: str) -> list[dict]:
    return [{"pos": pos, "line": line} for pos, line in enumerate(lines, start=1)]


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table])), path
    )


def write_source(source_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables as Parquet and return the directory. Omitted tables are empty."""
    for name in TABLE_SCHEMAS:
        write_rows(source_dir / f"{name}.parquet", name, tables.get(name, ()))
    return str(source_dir)


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in ``source_dir`` registered as views."""
    connection = duckdb.connect(config={"threads": 2})
    for name in TABLE_SCHEMAS:
        path = Path(source_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def collect_row_counts(result: DataFrame | pa.Table) -> Counter:
    """Collect the rows as tuples and count the occurrences of each."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_matches_sql(result: DataFrame, query_name: str, source_dir: str) -> None:
    """Assert that schema and rows match the reference SQL (relative tolerance 1e-9 for doubles)."""
    assert_matches_statement(result, plain_sql(query_name), source_dir)


def assert_matches_statement(result: DataFrame, sql: str, source_dir: str) -> None:
    connection = connect_duckdb(source_dir)
    expected = pa.table(connection.sql(sql))
    actual = result.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]

    float_columns = [f.name for f in actual.schema if pa.types.is_floating(f.type)]
    connection.register("found", actual.drop_columns(float_columns))
    connection.register("wanted", expected.drop_columns(float_columns))
    extra = connection.sql("FROM found EXCEPT ALL FROM wanted LIMIT 3").fetchall()
    missing = connection.sql("FROM wanted EXCEPT ALL FROM found LIMIT 3").fetchall()
    assert not extra and not missing, f"extra {extra}, missing {missing}"

    sort_keys = [
        (column, "ascending")
        for column in actual.column_names
        if column not in float_columns
    ]
    for column in float_columns:
        pairs = zip(
            *(
                table.sort_by(sort_keys)[column].to_pylist()
                for table in (actual, expected)
            )
        )
        for actual_value, expected_value in pairs:
            assert actual_value == expected_value or math.isclose(
                actual_value, expected_value, rel_tol=1e-9
            ), column


def assert_rows(result: DataFrame, columns: str, expected: Iterable[tuple]) -> None:
    """Assert that the space-separated ``columns`` hold exactly the expected rows, in any order."""
    assert collect_row_counts(result.select(columns.split())) == Counter(expected)
