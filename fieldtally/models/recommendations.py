"""Report recommendations based on clusters of viewers with similar viewing history."""

from datetime import date, datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.config import DEFAULT_RUN_TIME
from fieldtally.functions.literals import explode_numbers, timestamp_ntz_literal
from fieldtally.models.features import SEED
from fieldtally.operators.directory import catalog_entries
from fieldtally.operators.sequences import get_top_n_per_group
from fieldtally.operators.visits import parse_identified_visits
from fieldtally.sources.scratch import materialize
from fieldtally.sources.tables import Source, scan_table

# Hashed feature dimension. The model is one centroid of this size per cluster, for any log size.
_PROFILE_SIZE = 2**13


def report_recommendations(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    cutoff_date: date | None = None,
    top_n: int = 5,
    n_clusters: int = 64,
) -> DataFrame:
    """Recommend to each viewer the ``top_n`` unopened reports most popular in their peer group.

    Peer groups are found by spherical k-means on the catalog reports that viewers opened before
    ``cutoff_date``. There are no pairwise comparisons of viewers or reports, so the cost scales
    only with the number of distinct (viewer, report) pairs. ``cutoff_date`` defaults to the start
    of the run's half-year, holding out later visits for evaluation; pass today to use all visits.
    ``n_clusters`` is the number of peer groups, at least two and independent of the log size.
    """
    cutoff_date = cutoff_date or date(run_time.year, 1 if run_time.month <= 6 else 7, 1)
    catalog = catalog_entries(scan_table(spark, source, "report_catalog"))
    interactions = materialize(
        parse_identified_visits(scan_table(spark, source, "visit_log"))
        .filter(F.col("visit_time") < timestamp_ntz_literal(cutoff_date))
        .select("viewer", "report_id")
        .distinct()
        .join(catalog, "report_id", "semi")
    )
    viewers = _cluster_viewers(interactions, n_clusters)
    # For a viewer who has opened k reports, only the group's first k + top_n can be recommended.
    candidates = (
        viewers.withColumn("rank", F.expr(f"explode(sequence(1, reports + {top_n}))"))
        .join(
            materialize(_rank_reports_by_group(interactions, viewers, n_clusters)),
            ["peer_group", "rank"],
        )
        .join(interactions, ["viewer", "report_id"], "anti")
    )
    recommendations = get_top_n_per_group(candidates, ["viewer"], ["rank"], top_n)
    return recommendations.select("viewer", "place", "report_id")


def _cluster_viewers(interactions: DataFrame, n_clusters: int) -> DataFrame:
    """Assign each ``viewer`` to a ``peer_group`` and count the ``reports`` they opened."""
    # collect_list is safe here: each viewer's list is bounded by the catalog size.
    report_lists = interactions.groupBy("viewer").agg(
        F.collect_list("report_id").alias("ids")
    )
    profiles = materialize(report_lists.sortWithinPartitions("viewer"))
    if profiles.isEmpty():
        clustered = profiles.withColumn("prediction", F.lit(0))
    else:
        hashing_tf = HashingTF(
            inputCol="ids", outputCol="features", numFeatures=_PROFILE_SIZE, binary=True
        )
        features_df = hashing_tf.transform(profiles)
        kmeans = KMeans(
            k=n_clusters,
            distanceMeasure="cosine",
            initMode="random",
            maxIter=10,
            seed=SEED,
        )
        clustered = kmeans.fit(features_df).transform(features_df)
    viewers = clustered.selectExpr(
        "viewer", "prediction AS peer_group", "size(ids) AS reports"
    )
    return materialize(viewers)


def _rank_reports_by_group(
    interactions: DataFrame, viewers: DataFrame, n_clusters: int
) -> DataFrame:
    """Rank all opened reports for each peer group by viewer count in the group, then overall."""
    group_counts = (
        interactions.join(viewers, "viewer").groupBy("peer_group", "report_id").count()
    )
    popularity_order = (F.desc("count"), F.desc("overall"), "report_id")
    rank_window = Window.partitionBy("peer_group").orderBy(*popularity_order)
    return (
        group_counts.groupBy("report_id")
        .agg(F.sum("count").alias("overall"))
        .withColumn("peer_group", explode_numbers(range(n_clusters)))
        .join(group_counts, ["peer_group", "report_id"], "left")
        .select(
            "peer_group", "report_id", F.row_number().over(rank_window).alias("rank")
        )
    )
