"""Test the source table audits against hand-computed results."""

import pytest

from fieldtally import queries
from tests.support import make_agent, assert_rows, make_entry, log, write_source

pytestmark = pytest.mark.side_by_side


def test_every_entry_is_reported_or_has_one_exclusion_reason(spark, tmp_path):
    ledger = [
        make_entry(20160231, 10_000_005),
        make_entry(20160201, -5),
        *[make_entry(20160201, 6_000_000, agntnum=None)] * 2,
        make_entry(None, 1, channel=None),
        make_entry(None, 2),
        make_entry(20141231, 4),
        make_entry(20160400, None),
    ]
    assert_rows(
        queries.unreported_premium_audit(
            spark, write_source(tmp_path, premium_entries=ledger)
        ),
        "outcome entries bzbf",
        [
            ("reported", 2, 10_000_000),
            ("beyond_limit", 2, 12_000_000),
            ("other_channel", 1, 1),
            ("no_day", 1, 2),
            ("outside_months", 2, 4),
        ],
    )


def test_reconciles_snapshots_with_active_roster_at_month_start(spark, tmp_path):
    roster = [
        make_agent("a", hire_day=20161101),
        make_agent("b", hire_day=20161002, leave_day=20161201),
    ]
    snapshot_keys = [(201611, "a")] * 3 + [
        (201612, "a"),
        (201612, "b"),
        (201612, None),
        (201412, "a"),
    ]
    history = [{"mon": month, "agntnum": agent_id} for month, agent_id in snapshot_keys]
    source = write_source(tmp_path, agents=roster, agent_history=history)
    assert_rows(
        queries.snapshot_roster_audit(spark, source),
        "mon in_both roster_only snapshot_only surplus_rows",
        [(201611, 1, 1, 0, 2), (201612, 1, 0, 1, 0)],
    )


def test_service_period_includes_hire_day_and_excludes_leave_day(spark, tmp_path):
    ledger = [
        make_entry(day)
        for day in (20160109, 20160110, 20160119, 20160120, 20160231, None)
    ]
    ledger += [
        make_entry(20160101, -1),
        make_entry(agntnum="a2"),
        make_entry(agntnum="a3"),
        make_entry(agntnum=None),
    ]
    roster = [make_agent("a1", hire_day=20160110, leave_day=20160120), make_agent("a2")]
    source = write_source(tmp_path, premium_entries=ledger, agents=roster)
    assert_rows(
        queries.out_of_service_production(spark, source),
        "agntnum reason entries first_day last_day",
        [
            ("a1", "before_hire", 1, 20160109, 20160109),
            ("a1", "after_leave", 2, 20160120, 20160231),
            ("a2", "no_hire_day", 1, 20160210, 20160210),
            ("a3", "not_on_roster", 1, 20160210, 20160210),
        ],
    )


def test_flags_unknown_codes_but_allows_null_names(spark, tmp_path):
    source = write_source(
        tmp_path,
        premium_entries=[make_entry(), *[make_entry(branch="b1", teamnum=None)] * 2],
        agents=[make_agent("a1"), make_agent("D1"), make_agent("T1", aracde="R1 ")],
        branches=[{"branch": "B1"}],
        areas=[{"aracde": "R1"}],
    )
    assert_rows(
        queries.unknown_code_audit(spark, source),
        "source_table source_column code n_rows",
        [
            ("premium_entries", "branch", "b1", 2),
            ("premium_entries", "teamnum", None, 2),
            ("agents", "aracde", "R1 ", 1),
        ],
    )


def test_flags_team_name_collisions_for_same_named_or_missing_leaders(spark, tmp_path):
    ledger = [
        make_entry(teamnum=team) for team in ("T1", "T1", "T2", "T3", "unknown", None)
    ]
    roster = [
        make_agent("T1", "李四"),
        make_agent("T2", " 李四 "),
        make_agent("T3", "王五"),
    ]
    source = write_source(tmp_path, premium_entries=ledger, agents=roster)
    assert_rows(
        queries.namesake_unit_audit(spark, source),
        "series branch_name teamname units gmbf",
        [("营业组", None, "李四组", 2, 300), ("营业组", None, "无头组", 2, 200)],
    )


def test_counts_year_filter_matches_by_field(spark, tmp_path):
    lines = [
        "r2015  ##u##2015-01-01",
        "r2015##u##2016-01-01",
        "r##u##2016##y=2015",
        "r##u##2016",
    ]
    assert_rows(
        queries.visit_year_filter_audit(
            spark, write_source(tmp_path, visit_log=log(*lines))
        ),
        "report_id matched in_time in_id elsewhere",
        [("r2015", 2, 1, 1, 0), ("r", 1, 0, 0, 1)],
    )
