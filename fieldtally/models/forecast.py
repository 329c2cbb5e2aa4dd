"""One-month-ahead forecast of standard premium per team."""

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.config import DEFAULT_RUN_TIME, STANDARD_PREMIUM
from fieldtally.functions.amounts import tally, total
from fieldtally.functions.dates import to_month_index
from fieldtally.models.features import build_feature_vector
from fieldtally.operators.production import (
    build_kpi_predicate,
    get_all_monthly_entries,
    aggregate_premiums,
)
from fieldtally.periods import add_months, day_window, to_month_key
from fieldtally.sources.scratch import materialize
from fieldtally.sources.tables import Source, scan_table

# Months of history used as features, including the latest month.
LOOKBACK_MONTHS = 3
_LAG_FEATURES = {
    f"{metric}_{lag}": (metric, lag)
    for metric in ("bzbf", "entries")
    for lag in range(LOOKBACK_MONTHS)
}


def team_premium_forecast(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    month: int | None = None,
) -> DataFrame:
    """Forecast ``month`` for every channel and team leader with entries in the previous month.

    A single linear regression, trained on all teams and all earlier months, predicts a month from
    the premiums and entry counts of the previous three. A square-root transform keeps the largest
    teams and individual large policies from dominating the fit. ``month`` defaults to the last
    complete month, so the forecast can be compared with ``actual``; no data from that month leaks
    into the model.
    """
    month = month or add_months(to_month_key(run_time), -1)
    prev_month = add_months(month, -1)
    entries = get_all_monthly_entries(scan_table(spark, source, "premium_entries"))
    history = materialize(
        _build_team_history(entries.filter(F.col("sale_day") <= day_window(month)[1]))
    )
    history = history.withColumn(
        "features", build_feature_vector(map(_signed_sqrt, _LAG_FEATURES))
    )

    train_df = history.filter(F.col("mon") < prev_month)
    scoring_df = history.filter(F.col("mon") == prev_month)
    if train_df.isEmpty():
        forecast_expr = "double(bzbf_0)"
    else:
        train_df = train_df.withColumn("label", F.expr(_signed_sqrt("actual")))
        scoring_df = (
            LinearRegression(solver="normal", regParam=1e-3)
            .fit(train_df)
            .transform(scoring_df)
        )
        forecast_expr = "prediction * abs(prediction)"
    return scoring_df.selectExpr(
        "channel",
        "teamnum",
        "bzbf_0 AS previous",
        "actual",
        f"{forecast_expr} AS forecast",
    )


def _build_team_history(entries: DataFrame) -> DataFrame:
    """Build lag features and next month's premium (``actual``) per team and month with entries."""
    team_keys = ("channel", "teamnum")
    monthly = (
        aggregate_premiums(
            entries.filter("teamnum IS NOT NULL"), *team_keys, "mon", "agntnum"
        )
        .groupBy(*team_keys, "mon")
        .agg(
            total("bzbf", where=build_kpi_predicate(STANDARD_PREMIUM)).alias("bzbf"),
            tally("entries").alias("entries"),
        )
        .withColumn("month_no", to_month_index("mon"))
    )
    team_window = Window.partitionBy(*team_keys).orderBy("month_no")

    def shift_metric(metric: str, months: int) -> Column:
        """Return ``metric`` at a calendar month offset, or 0 if the team had no entries then."""
        return F.zeroifnull(
            F.max(metric).over(team_window.rangeBetween(months, months))
        )

    lag_columns = (
        shift_metric(metric, -lag).alias(name)
        for name, (metric, lag) in _LAG_FEATURES.items()
    )
    return monthly.select(
        *team_keys, "mon", *lag_columns, shift_metric("bzbf", 1).alias("actual")
    )


def _signed_sqrt(value: str) -> str:
    return f"signum({value}) * sqrt(abs({value}))"
