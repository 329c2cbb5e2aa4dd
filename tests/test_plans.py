"""Test the physical plan properties that scalability depends on."""

import re

import pytest

from fieldtally import queries
from fieldtally.periods import month_range
from fieldtally.sources.period_table import Version
from fieldtally.streaming import ledger
from tests.support import assert_rows, make_entry, log, write_source


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def regrouped(monkeypatch) -> list:
    """Capture the rows that are reshuffled when written to a table."""
    captured_rows, original_add = [], Version.add

    def spy_add(version, rows=None, copied=None):
        captured_rows.extend([] if rows is None else rows.collect())
        return original_add(version, rows, copied)

    monkeypatch.setattr(Version, "add", spy_add)
    return captured_rows


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def find_ledger_scans(plan: str) -> list[str]:
    return [
        section
        for section in plan.split("\n\n")
        if "ReadSchema" in section and "sale_day" in section
    ]


def test_yoy_comparison_uses_two_shuffles_and_no_join(spark, odd_source, plan_of):
    operators = extract_operators(
        plan_of(queries.team_tier_counts_yoy(spark, odd_source))
    )
    assert operators.count("Exchange") == 2
    assert not [operator for operator in operators if "Join" in operator]


def test_only_sessions_near_midnight_are_reshuffled(spark, tmp_path, regrouped):
    visits = log("a##day##2016-01-05 12:00:00", "a##night##2016-01-05 23:50:00")
    source = write_source(tmp_path, visit_log=visits)
    assert queries.stream_viewer_sessions(spark, source).count() == 2
    assert {row.viewer for row in regrouped} == {"night"}


def test_only_duplicate_entries_are_shuffled_by_id(
    spark, tmp_path, monkeypatch, plan_of
):
    original_first_arrivals = ledger._first_arrivals
    original_copies_of = ledger._copies_of
    shuffled_ids = []
    plans = []

    def spy_first_arrivals(updates_df):
        shuffled_ids.extend(row.entry_id for row in updates_df.collect())
        return original_first_arrivals(updates_df)

    def spy_copies_of(resent_df, arrivals_df):
        duplicates_df = original_copies_of(resent_df, arrivals_df)
        plans.append(plan_of(duplicates_df))
        return duplicates_df

    monkeypatch.setattr(ledger, "_first_arrivals", spy_first_arrivals)
    monkeypatch.setattr(ledger, "_copies_of", spy_copies_of)
    entries = [make_entry(bzbf=1) for _ in range(50)]
    source = write_source(tmp_path, premium_entries=[*entries, entries[0]])
    assert_rows(
        queries.stream_daily_team_premium(spark, source), "entries bzbf", [(50, 50)]
    )

    (plan,) = plans
    assert shuffled_ids == [entries[0]["entry_id"]]
    assert (
        plan.index("might_contain") < plan.index(") Exchange")
        and "Broadcast" not in plan
    )
    assert not [key for key in spark.conf.getAll if "bloomFilter" in key]


def test_leaderboard_applies_partial_top_k_before_shuffle(spark, odd_source, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        queries.agent_leaderboard(spark, odd_source)
    )
