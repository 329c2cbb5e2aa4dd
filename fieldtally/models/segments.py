"""K-means segmentation of agents by production."""

from datetime import datetime

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.config import DEFAULT_RUN_TIME
from fieldtally.functions.amounts import tally, total
from fieldtally.models.features import SEED, build_feature_vector
from fieldtally.operators.production import aggregate_premiums
from fieldtally.plans.inputs import read_agent_entries
from fieldtally.sources.scratch import materialize
from fieldtally.sources.tables import Source

_FEATURES = {
    "volume": "log1p(entries)",
    "premium": "log1p(greatest(bzbf, 0))",
    "regularity": "double(months)",
}
# A feature with a standard deviation below this is constant up to floating-point error.
_MIN_SPREAD = 1e-12


def agent_production_segments(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    segments: int = 5,
) -> DataFrame:
    """Cluster agents with k-means by entry count, premium and number of active months.

    The fixed tiers use a single month's premium. Segments also distinguish steady sellers of small
    policies from agents with one large sale. They are numbered from lowest to highest production.
    """
    agents = materialize(
        aggregate_premiums(
            read_agent_entries(spark, source, run_time), "agntnum", "mon"
        )
        .groupBy("agntnum")
        .agg(
            tally("entries").alias("entries"),
            total("bzbf").alias("bzbf"),
            F.count("*").alias("months"),
        )
        .sortWithinPartitions("agntnum")
    )
    stddevs = agents.selectExpr(
        *(f"stddev_pop({e}) AS {n}" for n, e in _FEATURES.items())
    ).first()
    # Distances are translation invariant, so features need scaling but not centering.
    scaled = [
        f"{expr} / {stddevs[name]}D"
        for name, expr in _FEATURES.items()
        if (stddevs[name] or 0) > _MIN_SPREAD
    ]
    if not scaled:
        return agents.withColumn("segment", F.lit(0))

    features = agents.withColumn("features", build_feature_vector(scaled))
    # The default solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=segments, solver="row", seed=SEED, maxIter=30, tol=0.02).fit(
        features
    )
    cluster_order = np.argsort([centroid.sum() for centroid in model.clusterCenters()])
    segment = F.get(F.lit(np.argsort(cluster_order).tolist()), "prediction").alias(
        "segment"
    )
    return model.transform(features).select(*agents.columns, segment)
