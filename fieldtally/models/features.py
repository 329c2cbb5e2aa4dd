"""Feature helpers and constants shared by the models."""

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F

# Training uses a fixed seed and sorted input for reproducibility.
SEED = 7


def build_feature_vector(features: Iterable[str]) -> Column:
    """Assemble SQL expressions into a Spark ML vector, replacing nulls with 0."""
    values = ", ".join(f"coalesce(double({feature}), 0D)" for feature in features)
    return array_to_vector(F.expr(f"array({values})"))
