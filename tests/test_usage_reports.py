"""Test portal usage reports on small visit logs against hand-calculated results."""

import pytest

from fieldtally import queries
from tests.support import assert_rows, catalog, log, write_source

pytestmark = pytest.mark.side_by_side


def make_visit_line(
    report: str, viewer: str = "u", day: str = "2016-03-01", time: str = "08:00:00"
) -> str:
    return f"{report}  ##{viewer}##{day} {time}"


def test_anonymous_visits_count_as_visits_but_not_viewers(spark, tmp_path):
    lines = [
        make_visit_line("r"),
        make_visit_line("r"),
        make_visit_line("r", ""),
        make_visit_line("r", "", "2015-04-01"),
    ]
    source = write_source(
        tmp_path, visit_log=log(*lines, make_visit_line("r", day="2015-02-29"))
    )
    assert_rows(
        queries.report_usage_yoy(spark, source),
        "mon visits_this visits_last viewers_this viewers_last",
        [(201603, 3, 0, 1, 0), (201604, 0, 1, 0, 0)],
    )


def test_coview_pair_requires_at_least_two_shared_baskets(spark, tmp_path):
    baskets = {"u": "aabc", "v": "ab", "w": "a", "x": "b", "": "ac"}
    lines = [
        make_visit_line(report, viewer)
        for viewer in baskets
        for report in baskets[viewer]
    ]
    assert_rows(
        queries.report_coview_pairs(
            spark, write_source(tmp_path, visit_log=log(*lines))
        ),
        "report_a report_b together baskets_a baskets_b jaccard",
        [("a", "b", 2, 3, 3, 0.5)],
    )


def test_navigation_within_30_minutes_creates_edge(spark, tmp_path):
    lines = log(
        make_visit_line("a"),
        make_visit_line("b", time="08:30:00"),
        make_visit_line("c", time="09:00:01"),
    )
    ranks_df = queries.report_navigation_rank(
        spark, write_source(tmp_path, visit_log=lines)
    )
    assert_rows(ranks_df, "report_id in_weight out_weight", [("a", 0, 1), ("b", 1, 0)])
    # The PageRank scores satisfy a = 0.15 / 2 + 0.85 * b / 2 and a + b = 1.
    scores = dict(ranks_df.select("report_id", "score").collect())
    assert scores == pytest.approx({"a": 20 / 57, "b": 37 / 57})


def test_returns_top_five_distinct_reports_per_section(spark, tmp_path):
    source = write_source(
        tmp_path,
        visit_log=log(*(make_visit_line(f"gx{number}") for number in "1234566")),
        report_catalog=catalog("gx6##infor", *(f"gx{number}" for number in "123456")),
    )
    assert_rows(
        queries.top_reports_per_section(spark, source),
        "place report_id title visits",
        [
            (1, "gx6", "infor", 2),
            *((number + 1, f"gx{number}", "", 1) for number in range(1, 5)),
        ],
    )


def test_detects_mismatches_between_visit_log_and_catalog(spark, tmp_path):
    source = write_source(
        tmp_path,
        visit_log=log("a##2015", "b##2015", "c##2015", "##2015", "d##2016"),
        report_catalog=catalog("a##gx", "b##GX", "b##other", "d##gx"),
    )
    assert_rows(
        queries.report_catalog_gaps(spark, source),
        "report_id gap visits catalog_lines",
        [
            ("b", "unlisted", 1, 2),
            ("c", "uncatalogued", 1, 0),
            ("", "uncatalogued", 1, 0),
            ("d", "unvisited", 0, 1),
        ],
    )
