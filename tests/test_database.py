"""Test JDBC reads and writes against an embedded Derby database."""

from collections import Counter
from dataclasses import replace

import pytest

from fieldtally import queries
from fieldtally.sources.database import Database
from fieldtally.sources.tables import scan_table
from tests.support import collect_row_counts, write_source


@pytest.fixture
def database(spark) -> Database:
    return Database.in_process(spark)


@pytest.fixture
def publish(spark, tmp_path_factory):
    def publish_rows(database: Database, *rows: dict, **options) -> Counter:
        source = write_source(tmp_path_factory.mktemp("rows"), kpi_store=rows)
        return collect_row_counts(
            queries.kpi_database_publish(spark, source, database, "kpis", **options)
        )

    return publish_rows


def to_row_counts(*rows: dict) -> Counter:
    return Counter(tuple(row.values()) for row in rows)


def list_table_names(spark, database) -> set[str]:
    subquery = "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') names"
    return {name for (name,) in database.read(spark, subquery).collect()}


def test_partitioned_read_preserves_null_and_negative_keys(spark, database, odd_source):
    agents = scan_table(spark, odd_source, "agents")
    database.replace_slices(agents, "agents", ["agntnum"])
    assert collect_row_counts(
        scan_table(spark, database, "agents")
    ) == collect_row_counts(agents)
