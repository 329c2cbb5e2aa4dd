"""Test validation and repair of a stored KPI table against hand-calculated results."""

from datetime import datetime

import pytest

from fieldtally import queries
from tests.support import assert_rows, make_entry, make_kpi_row, write_source

pytestmark = pytest.mark.side_by_side

EARLY = datetime(2016, 1, 1)
LATE = datetime(2016, 12, 2, 6)
STORED_KPI_ROWS = [
    *[make_kpi_row(201601, 1, None, partname=None, teamname="")] * 2,
    make_kpi_row(201601, 4, None, branch=None, processing_time=LATE),
    make_kpi_row(201601, 8, 1, branch=None, category="收展"),
    make_kpi_row(201601, 99, category="个险", teamname=None),
]


def write_kpi_source(source_dir, *rows: dict, **tables) -> str:
    return write_source(source_dir, kpi_store=rows, **tables)


def test_reports_drift_for_branch_missing_from_either_month(spark, tmp_path):
    source = write_kpi_source(
        tmp_path,
        make_kpi_row(201511, 500, branch="gone"),
        make_kpi_row(201611, 1, 700, branch="new"),
        make_kpi_row(201511, 3, branch=None),
        make_kpi_row(201611, 1, None, branch=None),
        *[make_kpi_row(201511, 5)] * 2,
        make_kpi_row(201611, 1, 10),
        make_kpi_row(201610, 1, 9),
        make_kpi_row(201511, 9, kpi_name="标准保费"),
    )
    assert_rows(
        queries.kpi_prior_year_check(spark, source),
        "branch kpi_mon published quoted drift",
        [
            ("gone", 201611, 500, 0, -500),
            ("new", 201611, 0, 700, 700),
            (None, 201611, 3, 0, -3),
        ],
    )


def test_slice_coverage_assigns_first_matching_status(spark, tmp_path):
    extra_rows = [
        make_kpi_row(20161202, processing_time=LATE),
        make_kpi_row(201602, branch="合计"),
    ]
    coverage_df = queries.kpi_slice_coverage(
        spark, write_kpi_source(tmp_path, *STORED_KPI_ROWS, *extra_rows)
    )
    assert (
        coverage_df.filter("status = 'missing' AND last_stamp IS NULL").count() == 293
    )
    assert_rows(
        coverage_df.filter("status != 'missing'"),
        "category kpi_mon n_rows n_stamps last_stamp status",
        [
            ("营销", 201601, 3, 2, LATE, "mixed"),
            ("收展", 201601, 1, 1, EARLY, "stale"),
            ("营销", 20161202, 1, 1, LATE, "fresh"),
        ],
    )


def test_restatement_diff_counts_changes_by_cell(spark, tmp_path):
    unnamed_org = {"branch": None, "partname": "无头部", "teamname": None}
    stored_values = [
        ("same", 2, 0),
        ("same", 3, None),
        ("last year", 5, 1),
        ("gone", 20, 0),
    ]
    areas = ["same", "last year", "new"]
    source = write_kpi_source(
        tmp_path,
        *(
            make_kpi_row(201602, current, prior, aracde=area, **unnamed_org)
            for area, current, prior in stored_values
        ),
        premium_entries=[make_entry(20160210, 5, aracde=area) for area in areas],
        areas=[{"aracde": area, "area_name": area} for area in areas],
    )
    assert_rows(
        queries.kpi_restatement_diff(spark, source).filter("kpi_name = '规模保费'"),
        "branch added removed changed unchanged this_delta",
        [(None, 1, 1, 1, 1, -15)],
    )
