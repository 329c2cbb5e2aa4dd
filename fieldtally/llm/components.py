"""Group near duplicates into connected components, pruning redundant edges within each task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.frames import save_step
from fieldtally.operators.graph import connected_components


class SpanningForest:
    """Task-local union-find that reduces any number of edges to at most ``num_nodes - 1``."""

    def __init__(self, num_nodes: int):
        self.roots = np.arange(num_nodes)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                self.roots, grandparents := self.roots[self.roots]
            ):
                self.roots = grandparents


def with_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component_first``, the minimum ``first`` in each node's connected component.

    ``nodes_df`` has a unique ``node`` key, referenced by ``src`` and ``dst`` in ``edges_df``.
    """
    members_df = save_step(
        connected_components(edges_df)
        .join(nodes_df, "node")
        .select("node", "component", "first")
    )
    leaders_df = save_step(
        members_df.groupBy("component").agg(F.min("first").alias("leader"))
    )
    node_leaders_df = members_df.join(leaders_df, "component").select("node", "leader")
    return (
        nodes_df.join(node_leaders_df, "node", "left")
        .withColumn("component_first", F.coalesce("leader", "first"))
        .drop("leader")
    )
