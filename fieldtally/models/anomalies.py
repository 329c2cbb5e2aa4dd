"""Anomaly detection on daily team premiums, flagging outliers for review before publication."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.config import (
    CHANNEL_TEAM_KEYS,
    DEFAULT_RUN_TIME,
    PREMIUM_KPIS,
    PREMIUM_LIMIT,
    ProductionKpi,
)
from fieldtally.functions.amounts import total
from fieldtally.plans.inputs import reported_entries
from fieldtally.sources.scratch import materialize
from fieldtally.sources.tables import Source

_AMOUNT_COLUMNS = tuple(kpi.amount for kpi in PREMIUM_KPIS)
# Weight of the channel-level prior, in days of a team's own history.
_PRIOR_DAYS = 10
# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Floor on the log-scale spread, so that low-variance teams do not alert on small deviations.
_MIN_SPREAD = 0.25


def premium_anomaly_alerts(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    threshold: float = 3.5,
    dip_threshold: float = 6.0,
) -> DataFrame:
    """Flag the days on which a team's gross or standard premium is unusually large or small.

    Each team's baseline level and spread are estimated from the log-scale median and quartiles of
    its days with sales, which are robust to outliers. ``score`` is the day's distance from
    ``usual`` in standard deviations, and ``kind`` is spike, reversal or dip. Days with a single
    small policy give the distribution a long lower tail, so dips have a separate, higher threshold.
    A ``largest_entry`` close to a spike's ``premium`` suggests a data entry error, not high sales.

    All entries are included. ``beyond_limit`` indicates that an agent who sold that day has a
    monthly total over the premium limit, which excludes all their sales from the month's KPIs.
    """
    team_days = materialize(
        _aggregate_team_days(reported_entries(spark, source, run_time))
    )
    kpi_scores = F.inline(F.array(*map(_score_anomaly, PREMIUM_KPIS)))
    kind = F.expr("IF(score < 0, 'dip', IF(premium < 0, 'reversal', 'spike'))")
    return (
        team_days.withColumn("team", F.struct(*CHANNEL_TEAM_KEYS))
        .join(_estimate_smoothed_baselines(team_days), "team")
        .select("team.*", "sale_day", "entries", "beyond_limit", kpi_scores)
        .filter((F.col("score") >= threshold) | (F.col("score") <= -dip_threshold))
        .withColumns({"score": F.abs("score"), "kind": kind})
    )


def _score_anomaly(kpi: ProductionKpi) -> Column:
    """Return a struct with a daily premium KPI and its robust z-score against the team baseline."""
    level = F.col(f"level_{kpi.amount}")
    spread = F.greatest(f"spread_{kpi.amount}", F.lit(_MIN_SPREAD))
    return F.struct(
        F.lit(kpi.label).alias("kpi_name"),
        F.col(kpi.amount).alias("premium"),
        F.col(f"largest_{kpi.amount}").alias("largest_entry"),
        F.expm1(level).alias("usual"),
        ((_log_magnitude(kpi.amount) - level) / spread).alias("score"),
    )


def _log_magnitude(amount: str) -> Column:
    """Return ``log1p(abs(amount))``, or null for a net-zero day, which is uninformative."""
    return F.expr(f"IF({amount} = 0, NULL, log1p(abs(double({amount}))))")


def _aggregate_team_days(entries: DataFrame) -> DataFrame:
    agent_month_keys = (*CHANNEL_TEAM_KEYS, "agntnum", "mon")
    sums = [total(amount).alias(amount) for amount in _AMOUNT_COLUMNS]
    return (
        entries.groupBy(*agent_month_keys, "sale_day")
        .agg(
            F.count("*").alias("entries"),
            *sums,
            *(
                F.max(F.abs(amount)).alias(f"largest_{amount}")
                for amount in _AMOUNT_COLUMNS
            ),
        )
        .withColumn(
            "month_total", F.sum("bzbf").over(Window.partitionBy(*agent_month_keys))
        )
        .groupBy(*CHANNEL_TEAM_KEYS, "sale_day")
        .agg(
            F.sum("entries").alias("entries"),
            F.bool_or(F.abs("month_total") > PREMIUM_LIMIT).alias("beyond_limit"),
            *sums,
            *(
                F.max(f"largest_{amount}").alias(f"largest_{amount}")
                for amount in _AMOUNT_COLUMNS
            ),
        )
    )


def _estimate_smoothed_baselines(team_days: DataFrame) -> DataFrame:
    """Estimate baselines per ``team``, shrinking those with few days towards the channel mean."""
    baselines = materialize(_estimate_team_baselines(team_days))
    stat_columns = [
        f"{kind}_{amount}" for kind in ("level", "spread") for amount in _AMOUNT_COLUMNS
    ]

    def compute_prior(stat: str) -> Column:
        weighted_mean = (
            f"sum({stat} * days) / sum(days) FILTER (WHERE {stat} IS NOT NULL)"
        )
        return F.expr(weighted_mean).alias(f"typical_{stat}")

    def shrink_to_prior(stat: str) -> Column:
        weighted_sum = f"{stat} * days + typical_{stat} * {_PRIOR_DAYS}"
        return F.expr(f"({weighted_sum}) / (days + {_PRIOR_DAYS})").alias(stat)

    priors = materialize(
        baselines.groupBy("channel").agg(*map(compute_prior, stat_columns))
    )
    team = F.struct(*CHANNEL_TEAM_KEYS).alias("team")
    return baselines.join(priors, "channel").select(
        team, *map(shrink_to_prior, stat_columns)
    )


def _estimate_team_baselines(team_days: DataFrame) -> DataFrame:
    """Estimate each team's levels and spreads from its own history.

    A team has at most one row per calendar day, so exact percentiles are affordable.
    """
    aggs = [F.count("*").alias("days")]
    for amount in _AMOUNT_COLUMNS:
        quartiles = F.percentile(_log_magnitude(amount), [0.25, 0.5, 0.75])
        spread = (quartiles[2] - quartiles[0]) / _NORMAL_IQR
        aggs += [
            quartiles[1].alias(f"level_{amount}"),
            spread.alias(f"spread_{amount}"),
        ]
    return team_days.groupBy(*CHANNEL_TEAM_KEYS).agg(*aggs)
