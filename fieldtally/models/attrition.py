"""Attrition prediction for active agents."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.config import DEFAULT_RUN_TIME
from fieldtally.functions.amounts import count_where
from fieldtally.functions.dates import (
    to_month_index,
    day_key_to_month_key,
    timestamp_to_month_key,
    next_month,
)
from fieldtally.functions.literals import timestamp_ntz_literal
from fieldtally.models.features import build_feature_vector
from fieldtally.operators.headcount import filter_supervisors, get_agents_at_month_start
from fieldtally.periods import add_months, month_start_date, to_month_key
from fieldtally.sources.scratch import materialize
from fieldtally.sources.tables import Source, scan_table

# Length of both the prediction horizon and the feature lookback window.
HORIZON_MONTHS = 3

_FEATURES = (
    "log1p(greatest(tenure, 0))",
    f"tenure <= {HORIZON_MONTHS}",
    "tenure < 12",
    "supervises",
    "log1p(entries)",
    "log1p(latest_entries)",
    "log1p(greatest(bzbf, 0))",
    f"log1p(entries / least(greatest(tenure, 1), {HORIZON_MONTHS}))",
)


def agent_attrition_scores(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    month: int | None = None,
    training_cutoffs: int = 6,
) -> DataFrame:
    """Predict three-month attrition probability for each agent active at the start of ``month``.

    A logistic regression is trained on point-in-time features from earlier cutoff dates, three
    months apart. ``month`` defaults to the latest month whose label, ``has_left``, is known at run
    time, so the scores can be backtested; pass the current month to predict future attrition.

    ``training_cutoffs`` limits the training set to the agents active on that many of the most
    recent cutoff dates, covering 18 months by default. Increase it if more history is available.
    All active agents are scored regardless of this limit.
    """
    month = month or add_months(to_month_key(run_time), -HORIZON_MONTHS)
    cutoffs = [
        add_months(month, -HORIZON_MONTHS * lag) for lag in range(training_cutoffs + 1)
    ]
    examples = materialize(_build_examples(spark, source, cutoffs)).withColumns(
        {
            "features": build_feature_vector(_FEATURES),
            "label": F.col("has_left").cast("double"),
        }
    )
    train_df = examples.filter(F.col("mon") < month)
    scoring_df = examples.filter(F.col("mon") == month)

    n_examples, n_positives = train_df.agg(
        F.count("*"), count_where("has_left")
    ).first()
    if n_positives in (0, n_examples):
        # The classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        base_rate = (n_positives + 1) / (n_examples + 2)
        return scoring_df.select("agntnum", "has_left", F.lit(base_rate).alias("score"))

    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(train_df)
    score = vector_to_array("probability")[1].alias("score")
    return model.transform(scoring_df).select("agntnum", "has_left", score)


def _build_examples(
    spark: SparkSession, source: Source, cutoffs: list[int]
) -> DataFrame:
    """Build point-in-time features and a label per cutoff month (``mon``) and active agent."""
    horizon_ends = ", ".join(
        f"{mon}, {add_months(mon, HORIZON_MONTHS) * 100 + 1}" for mon in cutoffs
    )
    active_agents = (
        get_agents_at_month_start(scan_table(spark, source, "agents"), cutoffs)
        .withColumn("hire_mon", day_key_to_month_key("hire_day"))
        .select(
            "agntnum",
            "mon",
            (to_month_index("mon") - to_month_index("hire_mon")).alias("tenure"),
            F.expr(f"(leave_day <= map({horizon_ends})[mon]) IS TRUE AS has_left"),
        )
    )
    supervisors = (
        filter_supervisors(scan_table(spark, source, "agent_history"), cutoffs)
        .selectExpr("agntnum", "mon", "true AS supervises")
        .distinct()
    )
    activity = _aggregate_prior_activity(
        scan_table(spark, source, "premium_entries"), cutoffs
    )
    join_keys = ["agntnum", "mon"]
    return active_agents.join(activity, join_keys, "left").join(
        supervisors, join_keys, "left"
    )


def _aggregate_prior_activity(entries: DataFrame, cutoffs: list[int]) -> DataFrame:
    """Aggregate each agent's entries posted in the lookback window before each cutoff."""
    cutoff_by_month = {
        add_months(mon, -lag): mon
        for mon in cutoffs
        for lag in range(1, HORIZON_MONTHS + 1)
    }
    map_args = ", ".join(f"{posted}, {mon}" for posted, mon in cutoff_by_month.items())
    return (
        entries.filter(
            F.col("posted_at")
            >= timestamp_ntz_literal(month_start_date(min(cutoff_by_month)))
        )
        .filter(
            F.col("posted_at") < timestamp_ntz_literal(month_start_date(max(cutoffs)))
        )
        .withColumn("posted", timestamp_to_month_key("posted_at"))
        .withColumn("mon", F.expr(f"map({map_args})[posted]"))
        .groupBy("agntnum", "mon")
        .agg(
            F.count("*").alias("entries"),
            F.count_if(next_month("posted") == F.col("mon")).alias("latest_entries"),
            F.sum("bzbf").alias("bzbf"),
        )
    )
