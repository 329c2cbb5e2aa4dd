"""Test the sales reports on small inputs against hand-calculated results."""

from datetime import datetime

import pytest

from fieldtally import queries
from fieldtally.operators.sequences import MAX_WINDOW_ROWS
from tests.support import make_agent, assert_rows, make_entry, write_source

pytestmark = pytest.mark.side_by_side

LIMIT, BEYOND = 10_000_000, "10000000.0001"


def ledger(source_dir, *entries: dict, **tables) -> str:
    return write_source(source_dir, premium_entries=entries, **tables)


def test_mtd_pace_applies_kpi_limit_to_agent_totals(spark, tmp_path):
    source = ledger(
        tmp_path,
        make_entry(20161201, 100),
        make_entry(20161202, 50_000_000, agntnum="beyond"),
        make_entry(20151201, LIMIT + 50),
        make_entry(20151202, -LIMIT),
        make_entry(20151203, 450),
        make_entry(20161202, LIMIT, branch=None),
    )
    assert_rows(
        queries.branch_month_to_date_pace(spark, source),
        "branch so_far_this so_far_last month_last growth projected",
        [("B1", 100, 50, 500, 1.0, 1000.0), (None, LIMIT, 0, 0, None, None)],
    )


def test_team_premium_yoy_applies_limit_and_separates_years_for_null_department(
    spark, tmp_path
):
    source = ledger(
        tmp_path,
        make_entry(20160231, -LIMIT),
        make_entry(20160201, BEYOND, agntnum=None),
        make_entry(20150201, None),
        make_entry(20160301, 5, partnum=None),
        make_entry(20150301, 7, partnum=None),
        make_entry(20160300, 9),
        make_entry(20160301, 9, channel="yx"),
    )
    assert_rows(
        queries.team_premium_yoy(spark, source).filter("kpi_name = '标准保费'"),
        "partnum kpi_mon this_mon last_mon",
        [("D1", 201602, -LIMIT, 0), (None, 201603, 5, 0), (None, 201603, 0, 7)],
    )


def test_tier_migration_handles_gaps_limits_and_year_boundary(spark, tmp_path):
    source = ledger(
        tmp_path,
        make_entry(20151201, 1000),
        make_entry(20160101, -1),
        make_entry(20160301, LIMIT),
        make_entry(20151231, 2999, agntnum="a2"),
        make_entry(20160131, BEYOND, agntnum="a2"),
        make_entry(20150101, None, agntnum="a3"),
        make_entry(20160601, 5000, agntnum=None),
    )
    assert_rows(
        queries.tier_migration_matrix(spark, source),
        "mon from_tier to_tier n_agents",
        [
            (201502, 0, -2, 1),
            (201512, -2, 1000, 2),
            (201601, 1000, -1, 2),
            (201602, -1, -2, 2),
            (201603, -2, 100_000, 1),
            (201604, 100_000, -2, 1),
        ],
    )


@pytest.mark.parametrize("max_window_rows", [MAX_WINDOW_ROWS, 2])
def test_tier_is_attained_by_first_entry_reaching_threshold(
    spark, tmp_path, max_window_rows
):
    source = ledger(
        tmp_path,
        *[make_entry(20160201, 500, entry_id=9)] * 2,
        make_entry(20160202, None, entry_id=1),
        make_entry(20160202, 19_000, entry_id=2),
        make_entry(20160202, -19_500, entry_id=3),
        make_entry(20160205, 2500, entry_id=4),
        make_entry(20160205, "999.9999", agntnum="a2", entry_id=5),
    )
    assert_rows(
        queries.tier_attainment_days(spark, source, max_window_rows=max_window_rows),
        "tier entry_id sale_day kept",
        [
            (1000, 9, 20160201, True),
            (3000, 2, 20160202, True),
            (10_000, 2, 20160202, False),
            (20_000, 2, 20160202, False),
        ],
    )


@pytest.mark.parametrize("max_window_rows", [MAX_WINDOW_ROWS, 2])
def test_tied_teams_have_same_rank(spark, tmp_path, max_window_rows):
    december_entries = [
        make_entry(20151201, p, teamnum=t)
        for t, p in (("T1", 40), (None, 40), ("T3", 20))
    ]
    later_entries = [
        make_entry(20160101, -5, teamnum=None),
        make_entry(20160101, 5, teamnum="T3"),
        make_entry(20160201),
    ]
    source = ledger(tmp_path, *december_entries, *later_entries)
    assert_rows(
        queries.team_league_table(spark, source, max_window_rows=max_window_rows),
        "mon teamnum place share previous_place",
        [
            (201512, "T1", 1, 0.4, None),
            (201512, None, 1, 0.4, None),
            (201512, "T3", 3, 0.2, None),
            (201601, "T3", 1, None, 3),
            (201601, None, 2, None, 1),
            (201602, "T1", 1, 1.0, None),
        ],
    )


def test_reversals_are_attributed_to_original_selling_agent(spark, tmp_path):
    source = ledger(
        tmp_path,
        *[make_entry(bzbf=100, policy_no=1)] * 2,
        make_entry(bzbf=100, policy_no=1, agntnum="posted at the same time"),
        make_entry(bzbf=-50, policy_no=1, agntnum="a3"),
        make_entry(bzbf=200, policy_no=2),
        make_entry(bzbf=-200, policy_no=2),
        make_entry(bzbf=10, policy_no=3, agntnum=None),
        make_entry(bzbf=-30, policy_no=3),
        make_entry(bzbf=-99, policy_no=4),
        make_entry(bzbf=99, policy_no=None),
    )
    assert_rows(
        queries.policy_reversal_rates(spark, source),
        "agntnum policies fully_reversed partly_reversed written reversed reversal_rate",
        [("a1", 2, 1, 1, 400, 250, 0.625), (None, 1, 1, 0, 10, 30, 3.0)],
    )


def test_entries_use_last_known_grade_as_of_sale_month(spark, tmp_path):
    grade_rows = [(201602, "a1", "SA"), (201602, "a1", "FA"), (201603, "a1", None)]
    grade_rows += [(201605, "a1", "UM"), (201601, None, "AD")]
    history = [dict(zip(("mon", "agntnum", "agtype"), row)) for row in grade_rows]
    entries = [
        make_entry(20160101, 1),
        make_entry(20160101, 2, agntnum=None),
        make_entry(20160201, 4),
    ]
    source = ledger(tmp_path, *entries, make_entry(20160401, 8), agent_history=history)
    assert_rows(
        queries.premium_by_grade(spark, source),
        "mon agtype entries sellers bzbf",
        [(201601, None, 2, 1, 3), (201602, "FA", 1, 1, 4), (201604, "FA", 1, 1, 8)],
    )


def test_growth_bridge_classifies_agents_by_entry_presence_not_amount(spark, tmp_path):
    prior_year = {"stops": 30, "grows": None, None: 100, "even": 7}
    current_year = {"starts": -4, "grows": 20, None: 60, "even": 7}
    years = ((20150301, prior_year), (20160301, current_year))
    entries = [
        make_entry(day, bzbf, agntnum=agent_id)
        for day, premiums in years
        for agent_id, bzbf in premiums.items()
    ]
    assert_rows(
        queries.premium_growth_bridge(spark, ledger(tmp_path, *entries)),
        "mon bzbf_last started stopped grown shrunk bzbf_this",
        [(201603, 137, -4, -30, 20, -40, 83)],
    )


def test_posting_is_late_from_third_day_of_next_month(spark, tmp_path):
    source = ledger(
        tmp_path,
        make_entry(20151231, 1, posted_at=datetime(2016, 1, 2, 23, 59, 59, 999_999)),
        make_entry(20151231, 2, posted_at=datetime(2016, 1, 3)),
        make_entry(20151101, 4, posted_at=datetime(2015, 12, 31)),
        make_entry(20151101, None, posted_at=datetime(2016, 1, 1)),
    )
    assert_rows(
        queries.late_posting_impact(spark, source),
        "mon entries bzbf late_entries late_bzbf missed_entries missed_bzbf",
        [(201512, 2, 3, 1, 2, 1, 2), (201511, 2, 4, 2, 4, 1, 0)],
    )


def test_agent_monthly_production_aggregates_across_teams(spark, tmp_path):
    entries = [
        make_entry(bzbf=600),
        make_entry(bzbf=400, teamnum="T2"),
        make_entry(bzbf=-1, agntnum=None),
    ]
    source = ledger(tmp_path, *entries, agents=[make_agent("a1", " 张三 ")])
    assert_rows(
        queries.agent_monthly_production(spark, source),
        "agntnum agntname entries bzbf tier",
        [("a1", "张三", 2, 1000, 1000), (None, None, 1, -1, None)],
    )


def test_streaks_cross_year_boundary_and_end_at_non_qualifying_month(spark, tmp_path):
    premium_by_month = {
        201512: 3000,
        201601: LIMIT,
        201602: BEYOND,
        201603: 3000,
        201605: 4000,
        201606: 2999,
    }
    source = ledger(
        tmp_path,
        *(make_entry(mon * 100 + 1, bzbf) for mon, bzbf in premium_by_month.items()),
    )
    assert_rows(
        queries.agent_qualifying_streaks(spark, source),
        "first_mon final_mon months bzbf",
        [
            (201512, 201601, 2, LIMIT + 3000),
            (201603, 201603, 1, 3000),
            (201605, 201605, 1, 4000),
        ],
    )


def test_ytd_totals_carry_forward_through_empty_months(spark, tmp_path):
    source = ledger(
        tmp_path,
        make_entry(20160101, 10),
        make_entry(20150201, 8),
        make_entry(20160301, 2),
    )
    assert_rows(
        queries.area_premium_year_to_date(spark, source, datetime(2016, 3, 5)),
        "mon month_bzbf ytd_this ytd_last growth",
        [(201601, 10, 10, 0, None), (201602, 0, 10, 8, 0.25), (201603, 2, 12, 8, 0.5)],
    )


def test_daily_yoy_matches_on_month_and_day(spark, tmp_path):
    entries = [
        make_entry(20160229, 5),
        make_entry(20160229, -2, agntnum="a2"),
        make_entry(20150228, 0),
    ]
    assert_rows(
        queries.daily_premium_yoy_series(
            spark, ledger(tmp_path, *entries, make_entry(20160231))
        ),
        "kpi_day bzbf_this bzbf_last active_this active_last",
        [(20160229, 3, 0, 1, 0), (20160228, 0, 0, 0, 1)],
    )


def test_entries_are_attributed_to_agents_current_team(spark, tmp_path):
    entries = [
        make_entry(bzbf=1),
        make_entry(bzbf=2, teamnum=None),
        make_entry(bzbf=4, agntnum="unknown"),
    ]
    source = ledger(
        tmp_path, *entries, agents=[make_agent("a1", teamnum=None, channel="SZ")]
    )
    assert_rows(
        queries.premium_by_current_team(spark, source),
        "channel teamnum entries moved_entries bzbf",
        [("YX", None, 2, 1, 3), ("YX", "T1", 1, 0, 4)],
    )


def test_lineage_links_teams_with_two_shared_sellers(spark, tmp_path):
    sellers = {"T1": "ab", "T2": "abcd", "T3": "cd", "T4": "dd"}
    entries = [
        make_entry(teamnum=team, agntnum=agent_id)
        for team in sellers
        for agent_id in sellers[team]
    ]
    assert_rows(
        queries.team_lineage_groups(spark, ledger(tmp_path, *entries)),
        "teamnum lineage lineage_size sellers",
        [
            ("T1", "T1", 3, 2),
            ("T2", "T1", 3, 4),
            ("T3", "T1", 3, 2),
            ("T4", "T4", 1, 1),
        ],
    )


def test_range_production_date_and_premium_bounds_are_inclusive(spark, tmp_path):
    entries = [
        make_entry(20150101, 60_000),
        make_entry(20161202, 40_000),
        make_entry(20161203, LIMIT),
    ]
    source = ledger(tmp_path, *entries, make_entry(bzbf=99_999, teamnum=None))
    assert_rows(
        queries.team_range_production(spark, source),
        "teamnum bzbf_range rl_range",
        [("T1", 100_000, 1), (None, 0, 0)],
    )
