from datetime import date, datetime

import pytest

from fieldtally import periods
from fieldtally.config import SUPERVISORS
from fieldtally.functions.dates import day_in_periods, is_valid_day
from fieldtally.functions.literals import explode_numbers
from fieldtally.operators.kpi_rows import Slice, build_kpi_slices


@pytest.mark.parametrize(
    ("run_time", "months"),
    [
        ("2015-03-15 18:59", [201501, 201502, 201503]),
        ("2015-03-15 19:00", [201503]),
        ("2015-03-02 20:00", [201502]),
        ("2015-03-03 20:00", [201503]),
        ("2015-01-01 20:00", [201412]),
        ("2015-01-01 08:00", [201501]),
    ],
)
def test_refresh_months_depend_on_run_time(run_time, months):
    assert periods.get_refresh_months(datetime.fromisoformat(run_time)) == months


def test_cutoff_and_lag_are_configurable():
    assert periods.get_refresh_months(
        datetime(2015, 3, 5, 9), cutoff_hour=9, lag_days=5
    ) == [201502]


def test_leap_day_maps_to_nonexistent_prior_year_date():
    assert periods.prior_year_periods([20160229, 201602]) == [20150229, 201502]
    assert periods.ytd_days(date(2016, 3, 1))[-3:] == [20160228, 20160229, 20160301]


def test_month_arithmetic_crosses_year_boundary():
    assert periods.month_range(201511, 201602) == [201511, 201512, 201601, 201602]
    assert [periods.add_months(201601, n) for n in (-13, -1, 11, 12)] == [
        201412,
        201512,
        201612,
        201701,
    ]


def test_quarter_windows_end_on_last_calendar_day():
    assert periods.quarter_windows([201505, 201506, 201510]) == [
        (20150401, 20150630),
        (20151001, 20151231),
    ]


def test_builds_23_slices_per_month_and_20_per_day():
    assert len(build_kpi_slices([201601])) == 23
    assert len(build_kpi_slices([20160101])) == 20
    assert build_kpi_slices([201601, 20160101], [SUPERVISORS]) == [
        Slice("营销", "营业组", "主管人力", 201601)
    ]


def filter_days(spark, condition, *days):
    df = spark.range(1).select(explode_numbers(days).alias("day")).filter(condition)
    return [row.day for row in df.collect()]


def test_every_month_covers_day_1_to_31(spark):
    included = [20151231, 20160101, 20160231, 20160505]
    excluded = [20151232, 20151301, 20160100, 20160132, 20160301, 20160504, 201601, 0]
    condition = day_in_periods("day", [201512, 201601, 201602, 20160505])
    assert filter_days(spark, condition, *included, *excluded) == included


def test_only_eight_digit_calendar_dates_are_valid(spark):
    days = (20160229, 20150229, 20160400, 20161301, 9990101, 120160101, -20160101)
    assert filter_days(spark, is_valid_day("day"), *days) == [20160229]
