"""Helpers for small test corpora, including edge cases that every operator must handle."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.plain_sql import plain_sql

# Names that the operators use for intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row doc variant node first content start found host line lines removed score lang_pred ids "
    "fingerprint component_id matches block kept n_lines n_links tile a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "  Two  WORDS\n",
    "12345 ... !!!",
    "no\u00a0break\u2003em\x1cfield\x85next\x00nul",
    "İstanbul ΟΔΟΣ Straße e\u0301 \u0301 漢字かな 😀👍🏽",
    "it's we'll I'M <|endoftext|> x<|startoftext|>y",
]

_SYLLABLES = "ka lo mi ne su ta ré vi ön ze pu wa".split()


def generate_text(n_words: int, seed: int, syllables: list[str] = _SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def with_doc_ids(
    texts: Iterable[str | None], first: int = 0
) -> list[tuple[int, str | None]]:
    return list(enumerate(texts, first))


def documents(spark: SparkSession, rows: list[tuple], *columns: str) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text``, string ``columns`` and ``CONFLICTING_COLUMNS``."""
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(["text", *columns], pa.string())}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("other").alias(name) for name in CONFLICTING_COLUMNS))


def read_sample_rows(
    folder: Path, *columns: str, table: str = "documents"
) -> list[tuple]:
    arrow_table = pq.read_table(
        folder / f"{table}.parquet", columns=list(columns or ["doc_id", "text"])
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def assert_matches_sql(result: DataFrame, name: str, folder: Path) -> None:
    """Assert that ``result`` matches the reference SQL run over the documents in ``folder``."""
    connection = duckdb.connect(config={"threads": 2})
    connection.read_parquet(str(folder / "documents.parquet")).create_view("documents")
    expected = pa.table(connection.sql(plain_sql(name))).sort_by("doc_id")
    actual = result.toArrow().sort_by("doc_id")
    assert actual.schema.types == expected.schema.types
    for name, values in expected.to_pydict().items():
        is_float = pa.types.is_floating(expected[name].type)
        assert actual[name].to_pylist() == (
            pytest.approx(values, rel=1e-9) if is_float else values
        )
