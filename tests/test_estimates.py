"""Compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from fieldtally import queries
from fieldtally.operators.frequent import find_frequent_keys
from fieldtally.plain_sql import plain_sql
from tests.support import connect_duckdb, log, collect_row_counts, write_source

pytestmark = pytest.mark.side_by_side


@pytest.fixture(scope="module")
def sources(data_dir, odd_source) -> dict[str, str]:
    return {"sample": str(data_dir / "sf0.1"), "odd": odd_source}


def assert_close_counts(approx_rows, exact_rows) -> None:
    """Assert that distinct counts (last column) are within tolerance and other columns match."""
    estimates, counts = (
        {row[:-1]: row[-1] for row in rows} for rows in (approx_rows, exact_rows)
    )
    assert estimates.keys() == counts.keys()
    assert all(abs(estimates[key] - n) <= max(2, 0.05 * n) for key, n in counts.items())


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_approx_distinct_sellers_at_every_rollup_level(spark, sources, tables):
    source = sources[tables]
    levels = {
        "team": "branch, aracde, partnum, teamnum",
        "department": "branch, aracde, partnum, ''",
        "area": "branch, aracde, '', ''",
        "branch": "branch, '', '', ''",
        "company": "'', '', '', ''",
    }
    exact_sql = " UNION ALL ".join(
        f"""SELECT mon // 100, '{level}', {group_cols}, count(DISTINCT agntnum)
            FROM ({plain_sql("reported_entries")}) WHERE agntnum IS NOT NULL GROUP BY ALL"""
        for level, group_cols in levels.items()
    )
    result = queries.approx_selling_agents_rollup(spark, source)
    assert_close_counts(
        collect_row_counts(result), connect_duckdb(source).sql(exact_sql).fetchall()
    )


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_approx_report_audience_by_month_year_and_overall(spark, sources, tables):
    source = sources[tables]
    exact = connect_duckdb(source).sql(f"""
        SELECT report_id, period, count(*), count(DISTINCT viewer)
        FROM (SELECT *, unnest([printf('%06d', mon), printf('%04d', mon // 100), 'all']) AS period
              FROM ({plain_sql("visits")}) WHERE viewer IS NOT NULL)
        GROUP BY ALL
    """)
    assert_close_counts(
        collect_row_counts(queries.approx_report_audience(spark, source)),
        exact.fetchall(),
    )


def test_viewers_are_deduplicated_across_incremental_loads(spark, tmp_path):
    for name, viewers in {"first": "ab", "second": "bc"}.items():
        lines = log(*(f"r##{viewer}##2016-01-01 00:00:00" for viewer in viewers))
        source = write_source(tmp_path / name, visit_log=lines)
        result = queries.approx_report_audience(
            spark, source, str(tmp_path / "t"), append=True
        )
    assert set(collect_row_counts(result)) == {
        ("r", period, 4, 3) for period in ("201601", "2016", "all")
    }


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_premium_quantiles_are_within_rank_error(spark, sources, tables):
    source = sources[tables]
    exact = connect_duckdb(source).sql(f"""
        SELECT channel, mon, list(premium ORDER BY premium)
        FROM (SELECT channel, mon, agntnum, sum(bzbf) AS premium
              FROM ({plain_sql("reported_entries")}) WHERE agntnum IS NOT NULL GROUP BY ALL)
        GROUP BY ALL
    """)
    premiums_by_group = {
        (channel, mon): premiums for channel, mon, premiums in exact.fetchall()
    }

    result = queries.approx_agent_premium_quantiles(spark, source).collect()

    assert sorted(row[:2] for row in result) == sorted(premiums_by_group)
    for channel, mon, n, *estimates in result:
        premiums = premiums_by_group[channel, mon]
        assert n == len(premiums)
        quantiles = [premiums[0], *estimates, premiums[-1]]
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip(
            (0.25, 0.5, 0.9, 0.99), estimates, strict=True
        ):
            assert bisect_left(premiums, estimate) <= (probability + 0.002) * n + 1
            assert bisect_right(premiums, estimate) >= (probability - 0.002) * n - 1


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_frequent_requests_include_all_heavy_hitters_and_no_rare_keys(
    spark, sources, tables
):
    source = sources[tables]
    exact = connect_duckdb(source).sql(f"""
        SELECT report_id, coalesce(params, ''), count(*) FROM ({plain_sql("visits")}) GROUP BY ALL
    """)
    visits = {(report_id, params): n for report_id, params, n in exact.fetchall()}
    total = sum(visits.values())

    result = queries.approx_frequent_requests(spark, source).collect()

    assert {row[:2] for row in result} >= {
        key for key, n in visits.items() if n >= total / 1000
    }
    for row in result:
        assert row.total_visits == total
        assert (
            total / 2000
            <= visits[row[:2]]
            <= row.visits
            <= visits[row[:2]] + total / 2000
        )


def test_finds_key_at_frequency_threshold_in_long_tailed_data(spark):
    keys_df = spark.range(0, 100_000, 1, 7).selectExpr(
        "IF(id % 100 = 0, 'hit', string(id)) AS key"
    )
    (row,) = find_frequent_keys(keys_df, ["key"], share=0.01).collect()
    assert (row.key, row.total) == ("hit", 100_000)
    assert 1000 <= row.occurrences < 1500
