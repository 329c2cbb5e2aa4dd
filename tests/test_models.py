"""Test the ML models for held-out accuracy, temporal leakage and handling of small inputs."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from fieldtally import queries
from fieldtally.plain_sql import plain_sql
from fieldtally.sources.schemas import TABLE_SCHEMAS
from fieldtally.sources.tables import scan_table
from tests.support import (
    make_agent,
    assert_rows,
    catalog,
    connect_duckdb,
    make_entry,
    log,
    collect_row_counts,
    write_source,
)

pytestmark = pytest.mark.side_by_side


@pytest.fixture(scope="module")
def large(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def tables(spark, data_dir) -> dict:
    return {
        name: scan_table(spark, str(data_dir / "sf0.01"), name)
        for name in TABLE_SCHEMAS
    }


def test_attrition_scores_meet_minimum_auc(spark, large):
    scores_pdf = queries.agent_attrition_scores(spark, large).toPandas()

    active_agents = connect_duckdb(large).sql("""
        SELECT agntnum, coalesce(leave_day <= 20161201, false) FROM agents
        WHERE hire_day <= 20160901 AND coalesce(leave_day > 20160901, true)
    """)
    assert sorted(zip(scores_pdf.agntnum, scores_pdf.has_left)) == sorted(
        active_agents.fetchall()
    )
    assert scores_pdf.score.between(0, 1).all()
    n_positive = scores_pdf.has_left.sum()
    n_negative = (~scores_pdf.has_left).sum()
    u_statistic = (
        scores_pdf.score.rank()[scores_pdf.has_left].sum()
        - n_positive * (n_positive + 1) / 2
    )
    assert u_statistic / (n_positive * n_negative) >= 0.65


def test_attrition_scores_do_not_leak_future_data(spark, tables):
    cutoff_filter = "posted_at < TIMESTAMP_NTZ '2016-09-01'"
    as_of_tables = {
        "agents": tables["agents"].selectExpr(
            "* EXCEPT (leave_day)",
            "IF(leave_day > 20160901, NULL, leave_day) AS leave_day",
        ),
        "premium_entries": tables["premium_entries"].where(cutoff_filter),
        "agent_history": tables["agent_history"].where("mon <= 201609"),
    }
    full_scores, as_of_scores = (
        dict(
            queries.agent_attrition_scores(spark, source)
            .select("agntnum", "score")
            .collect()
        )
        for source in (tables, as_of_tables)
    )
    assert full_scores == pytest.approx(as_of_scores, abs=1e-9)


def test_attrition_score_is_low_constant_without_positive_training_labels(
    spark, tmp_path
):
    roster = [
        make_agent("a1", hire_day=20140101),
        make_agent("a2", hire_day=20140101, leave_day=20161201),
    ]
    scores_df = queries.agent_attrition_scores(
        spark, write_source(tmp_path, agents=roster)
    )
    assert set(collect_row_counts(scores_df)) == {
        ("a1", False, 1 / 14),
        ("a2", True, 1 / 14),
    }


def test_forecast_outperforms_previous_month_baseline(spark, large):
    result = queries.team_premium_forecast(spark, large)

    expected = connect_duckdb(large).sql(f"""
        WITH totals AS (
            SELECT channel, teamnum, mon, agntnum, sum(bzbf) AS premium
            FROM ({plain_sql("reported_entries")}) WHERE teamnum IS NOT NULL GROUP BY ALL
        )
        SELECT channel, teamnum,
               coalesce(sum(premium) FILTER (mon = 201610 AND abs(premium) <= 10000000), 0),
               coalesce(sum(premium) FILTER (mon = 201611 AND abs(premium) <= 10000000), 0)
        FROM totals GROUP BY ALL HAVING bool_or(mon = 201610)
    """)
    assert collect_row_counts(result.drop("forecast")) == Counter(expected.fetchall())
    teams_pdf = result.toPandas().astype({"previous": float, "actual": float})
    assert np.isfinite(teams_pdf.forecast).all()
    median_errors = (
        teams_pdf[["forecast", "previous"]].sub(teams_pdf.actual, axis=0).abs().median()
    )
    assert median_errors.forecast < median_errors.previous


def test_forecast_does_not_leak_target_month(spark, tables):
    as_of_tables = {
        "premium_entries": tables["premium_entries"].where("sale_day <= 20161031")
    }
    full_forecasts, as_of_forecasts = (
        {(row.channel, row.teamnum): row.forecast for row in result.collect()}
        for result in (
            queries.team_premium_forecast(spark, s) for s in (tables, as_of_tables)
        )
    )
    assert full_forecasts == pytest.approx(as_of_forecasts, rel=1e-9)


def test_forecast_uses_oldest_month_of_history(spark, tables):
    truncated_tables = {
        "premium_entries": tables["premium_entries"].where("sale_day DIV 100 != 201501")
    }
    full_total, truncated_total = (
        queries.team_premium_forecast(spark, source)
        .groupBy()
        .sum("forecast")
        .first()[0]
        for source in (tables, truncated_tables)
    )
    assert full_total != pytest.approx(truncated_total)


def test_forecast_falls_back_to_previous_month_without_history(spark, tmp_path):
    source = write_source(
        tmp_path, premium_entries=[make_entry(20161005, 70), make_entry(20161105, 90)]
    )
    assert set(collect_row_counts(queries.team_premium_forecast(spark, source))) == {
        ("YX", "T1", 70, 90, 70)
    }


def test_segments_are_compact_and_numbered_by_ascending_production(spark, large):
    result = queries.agent_production_segments(spark, large)

    expected = connect_duckdb(large).sql(f"""
        SELECT agntnum, count(*), sum(bzbf), count(DISTINCT mon)
        FROM ({plain_sql("reported_entries")}) WHERE agntnum IS NOT NULL GROUP BY ALL
    """)
    assert collect_row_counts(result.drop("segment")) == Counter(expected.fetchall())
    agents_pdf = result.toPandas()
    premium = agents_pdf.bzbf.astype(float).clip(lower=0)
    features = np.column_stack(
        [np.log1p(agents_pdf.entries), np.log1p(premium), agents_pdf.months]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(agents_pdf.segment) == set(range(5))
    centroids = np.array(
        [features[agents_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((features - centroids[agents_pdf.segment]) ** 2).sum() <= 0.2 * (
        features**2
    ).sum()
    nearest_segment = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_segment == agents_pdf.segment).mean() >= 0.95
    assert list(centroids.sum(axis=1)) == sorted(centroids.sum(axis=1))


@pytest.mark.parametrize("premiums", [[5, 5, 5], [5, 5, 900]])
def test_agents_with_identical_features_share_a_segment(spark, tmp_path, premiums):
    entries = [
        make_entry(bzbf=premium, agntnum=f"a{n}") for n, premium in enumerate(premiums)
    ]
    source = write_source(tmp_path, premium_entries=entries)
    result = queries.agent_production_segments(spark, source)
    assert [row.segment for row in result.orderBy("agntnum").collect()] == [
        int(premium > 5) for premium in premiums
    ]


def test_each_agent_gets_own_segment_when_fewer_agents_than_segments(spark, tmp_path):
    entries = [
        make_entry(20160105, 4000),
        make_entry(20160205, 5000),
        make_entry(20160105, 1000, agntnum="a2"),
    ]
    source = write_source(tmp_path, premium_entries=entries)
    result = queries.agent_production_segments(spark, source).select(
        "agntnum", "segment"
    )
    assert set(collect_row_counts(result)) == {("a1", 1), ("a2", 0)}


def test_recommendations_outperform_popularity_baseline(spark, large):
    train_reports = defaultdict(set)
    test_reports = defaultdict(set)
    visits = connect_duckdb(large).sql(f"""
        SELECT DISTINCT viewer, report_id, visit_time < '2016-07-01'
        FROM ({plain_sql("visits")}) SEMI JOIN ({plain_sql("catalog_entries")}) USING (report_id)
        WHERE viewer IS NOT NULL
    """)
    for viewer, report_id, in_training in visits.fetchall():
        (train_reports if in_training else test_reports)[viewer].add(report_id)
    viewer_counts = Counter(
        report_id for viewed in train_reports.values() for report_id in viewed
    )
    popular_reports = sorted(
        viewer_counts, key=lambda report_id: (-viewer_counts[report_id], report_id)
    )

    recommendations = defaultdict(dict)
    for viewer, rank, report_id in collect_row_counts(
        queries.report_recommendations(spark, large)
    ):
        recommendations[viewer][report_id] = rank

    assert recommendations.keys() == train_reports.keys()
    hits = baseline_hits = 0
    for viewer, ranks in recommendations.items():
        candidates = [
            report_id
            for report_id in popular_reports
            if report_id not in train_reports[viewer]
        ]
        assert sorted(ranks.values()) == [1, 2, 3, 4, 5]
        assert ranks.keys() <= set(candidates)
        hits += len(test_reports[viewer].intersection(ranks))
        baseline_hits += len(test_reports[viewer].intersection(candidates[:5]))
    assert hits >= 1.5 * baseline_hits


def test_recommends_all_candidates_when_fewer_than_top_k(spark, tmp_path):
    viewed = {"all": "abc", "most": "ab", "one": "a", "twin": "a", "lost": "z"}
    lines = [
        f"{r}##{viewer}##2016-01-01 08:00:00"
        for viewer, ids in viewed.items()
        for r in ids
    ]
    source = write_source(
        tmp_path,
        visit_log=log(*lines, "d##one##2016-07-01 00:00:00"),
        report_catalog=catalog("a", "b", "b", "c", "d"),
    )
    assert sorted(
        collect_row_counts(queries.report_recommendations(spark, source)).elements()
    ) == [
        ("most", 1, "c"),
        ("one", 1, "b"),
        ("one", 2, "c"),
        ("twin", 1, "b"),
        ("twin", 2, "c"),
    ]


def test_section_suggestions_match_held_out_labels(spark, large):
    result = queries.report_section_suggestions(spark, large).collect()

    expected = connect_duckdb(large).sql(f"""
        WITH reports AS (
            SELECT report_id, min(pos) AS first_pos FROM ({plain_sql("catalog_entries")})
            WHERE report_id != '' GROUP BY ALL
        )
        SELECT report_id, min(section)
        FROM reports LEFT JOIN ({plain_sql("section_keywords")}) ON contains(report_id, keyword)
        GROUP BY report_id, first_pos
        HAVING count(section) = 0 OR count(DISTINCT section) = 1 AND first_pos % 5 = 0
    """)
    assert Counter(row[:2] for row in result) == Counter(expected.fetchall())
    assert all(row.suggested_section for row in result)
    held_out_matches = [
        row.known_section == row.suggested_section
        for row in result
        if row.known_section
    ]
    assert len(held_out_matches) >= 100
    assert sum(held_out_matches) >= 0.85 * len(held_out_matches)


@pytest.mark.parametrize(("taught", "suggested"), [("x", None), ("bnk_x", "银保报表")])
def test_only_sections_seen_in_training_are_suggested(
    spark, tmp_path, taught, suggested
):
    source = write_source(tmp_path, report_catalog=catalog(f"{taught}##网点", "new"))
    result = queries.report_section_suggestions(spark, source).where(
        "report_id = 'new'"
    )
    assert set(collect_row_counts(result)) == {("new", None, suggested)}


def test_flags_data_entry_errors_relative_to_team_baseline(spark, tmp_path):
    # The ledger and its data entry errors are synthetic test data.
    rng = random.Random(1)
    entries = [
        make_entry(
            month * 100 + day, int(baseline * math.exp(rng.gauss(0, 0.3))), teamnum=team
        )
        for team, baseline in (("small", 1_000), (None, 5_000), ("large", 100_000))
        for month in range(201601, 201607)
        for day in range(1, 29)
    ]
    anomalies = [
        make_entry(20160310, 100_000, teamnum="small"),
        make_entry(20160411, -500_000, teamnum=None),
        make_entry(20160512, 10, gmbf=9_000_000, teamnum="large"),
        make_entry(20160613, 12_000_000, teamnum="small", agntnum="beyond the limit"),
    ]
    source = write_source(tmp_path, premium_entries=entries + anomalies)

    alerts_df = queries.premium_anomaly_alerts(spark, source)

    actual_df = alerts_df.select(
        "teamnum", "sale_day", "kpi_name", "kind", "largest_entry"
    )
    assert set(collect_row_counts(actual_df)) == {
        ("small", 20160310, "规模保费", "spike", 100_000),
        ("small", 20160310, "标准保费", "spike", 100_000),
        (None, 20160411, "规模保费", "reversal", 500_000),
        (None, 20160411, "标准保费", "reversal", 500_000),
        ("large", 20160512, "规模保费", "spike", 9_000_000),
        ("small", 20160613, "规模保费", "spike", 12_000_000),
        ("small", 20160613, "标准保费", "spike", 12_000_000),
    }
    assert set(
        collect_row_counts(alerts_df.where("beyond_limit").select("sale_day"))
    ) == {(20160613,)}


def test_flags_dips_and_large_entries_within_agent_limit(spark, tmp_path):
    # The ledger and its data entry errors are synthetic test data.
    entries = [
        make_entry(20160001 + 100 * m + d, 100_000)
        for m in range(1, 5)
        for d in range(28)
    ]
    entries += [
        make_entry(20160110, 10_050_000, agntnum="a2"),
        make_entry(20160129, -100_000, agntnum="a2"),
    ]
    entries += [
        make_entry(20160210, amount, agntnum="a2")
        for amount in (12_000_000, -6_000_000)
    ]
    source = write_source(
        tmp_path, premium_entries=[*entries, make_entry(20160330, 100)]
    )
    assert_rows(
        queries.premium_anomaly_alerts(spark, source).where("kpi_name = '标准保费'"),
        "sale_day premium kind beyond_limit",
        [
            (20160110, 10_150_000, "spike", False),
            (20160210, 6_100_000, "spike", False),
            (20160330, 100, "dip", False),
        ],
    )


def test_detects_injected_errors_in_sample_ledger(spark, tables):
    # Corrupt some sample entries to simulate typing three extra zeros.
    corruption_filter = (
        "entry_id % 200 = 0 AND bzbf BETWEEN 2000 AND 9000 AND channel IN ('YX', 'SZ')"
    )
    ledger_df = tables["premium_entries"].where(
        "sale_day BETWEEN 20150101 AND 20161202"
    )
    corrupted_df = ledger_df.selectExpr(
        "* EXCEPT (bzbf)", f"IF({corruption_filter}, bzbf * 1000, bzbf) AS bzbf"
    )
    key_cols = ("channel", "teamnum", "sale_day")

    alerts_df = queries.premium_anomaly_alerts(spark, {"premium_entries": corrupted_df})

    flagged = set(collect_row_counts(alerts_df.select(*key_cols)))
    injected = set(
        collect_row_counts(ledger_df.where(corruption_filter).select(*key_cols))
    )
    assert len(injected) >= 20
    assert len(flagged & injected) >= 0.9 * len(injected)
    assert (
        len(flagged - injected)
        <= 0.005 * ledger_df.select(*key_cols).distinct().count()
    )
