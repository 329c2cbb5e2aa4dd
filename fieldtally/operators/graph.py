"""Graph algorithms over an edge list with the columns ``src`` and ``dst``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.sources.scratch import materialize

# Virtual node through which PageRank redistributes score uniformly. No real node has an empty id.
_TELEPORT_NODE = ""
# Number of PageRank iterations per query plan before the lineage is truncated.
_ITERATIONS_PER_PLAN = 10


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component`` (minimum node id) and its ``size``.

    Uses a variant of randomized contraction (Bögeholz, Brand and Todor, 2020): every node merges
    into a nearby node with a low hash. Each iteration shrinks the graph by a constant factor,
    regardless of its diameter, and a node of any degree costs only an aggregation.
    """
    mappings = []
    edges = materialize(_to_undirected_edges(edges))
    while not mappings or not edges.isEmpty():
        mapping = _find_merge_targets(edges, salt=len(mappings))
        mappings.append(mapping)
        contracted = (
            edges.join(mapping.toDF("src", "new_src"), "src")
            .join(mapping.toDF("dst", "new_dst"), "dst")
            .selectExpr("new_src AS src", "new_dst AS dst")
        )
        edges = materialize(_to_undirected_edges(contracted))

    # Compose the mappings in reverse, smallest first, so the full node list is joined only once.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        roots = labels.toDF("target", "final")
        labels = mapping.join(roots, "target", "left").selectExpr(
            "node", "coalesce(final, target)"
        )
    labels = materialize(labels.toDF("node", "label"))
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return labels.join(materialize(components), "label").drop("label")


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
    return ordered.filter("src != dst").distinct()


def _find_merge_targets(edges: DataFrame, salt: int) -> DataFrame:
    """Map each ``node`` to the ``target`` that it merges into.

    Repeatedly following the minimum-hash neighbor ends in a 2-cycle. The minimum of the second and
    third hops is therefore the same for nearly all nodes around that cycle.
    """
    stack_args = ", ".join(
        f"{node_col}, struct(xxhash64({neighbor_col}, {salt}) AS lot, {neighbor_col} AS id)"
        for node_col, neighbor_col in (("src", "dst"), ("dst", "src"))
    )
    min_neighbors = materialize(
        edges.selectExpr(f"stack(2, {stack_args}) AS (node, neighbour)")
        .groupBy("node")
        .agg(F.min("neighbour").alias("step_1"))
    )
    walks = min_neighbors
    for step in (1, 2):
        next_hop = min_neighbors.toDF("at", f"step_{step + 1}")
        walks = walks.withColumn("at", F.col(f"step_{step}.id")).join(next_hop, "at")
    return walks.selectExpr("node", "least(step_2, step_3).id AS target")


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run weighted PageRank, returning ``in_weight``, ``out_weight`` and ``score`` per ``node``.

    ``edges`` must have a ``weight`` and non-empty string ids. Dangling nodes distribute their score
    uniformly. That uniform share is routed through a virtual node instead of being summed
    separately, so each iteration is one join and one aggregation, with no collect to the driver.
    """
    edges = materialize(edges)
    nodes = materialize(
        edges.selectExpr(
            "stack(2, dst, weight, 0L, src, 0L, weight) AS (node, inward, outward)"
        )
        .groupBy("node")
        .agg(F.sum("inward").alias("in_weight"), F.sum("outward").alias("out_weight"))
    )
    node_count = nodes.count()
    if not node_count:
        return nodes.withColumn("score", F.lit(0.0))

    transitions = materialize(
        _build_transition_weights(edges, nodes, node_count, damping)
    )
    scores = transitions.filter(F.col("node") == _TELEPORT_NODE).selectExpr(
        "dst AS node", f"share / {node_count} AS score"
    )
    for iteration in range(1, iterations + 1):
        scores = (
            scores.join(transitions, "node")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.expr("sum(score * share) AS score"))
        )
        if iteration % _ITERATIONS_PER_PLAN == 0 and iteration < iterations:
            scores = materialize(scores)
    return nodes.join(scores, "node")


def _build_transition_weights(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Compute the ``share`` of each ``node``'s score that an iteration sends to each ``dst``.

    The teleport node holds the uniform score that every node receives in the next iteration. That
    is a fixed fraction of each new score, so it is accumulated while the scores are propagated.
    """
    edge_transitions = (
        edges.withColumnRenamed("src", "node")
        .join(nodes, "node")
        .selectExpr("node", "dst", f"{damping}D * weight / out_weight AS share")
    )
    from_teleport = nodes.selectExpr(f"'{_TELEPORT_NODE}'", "node", "1D")
    to_nodes = edge_transitions.union(from_teleport)
    jump_probs = nodes.selectExpr(
        "node AS dst", f"IF(out_weight = 0, 1, 1 - {damping}D) AS spread"
    )
    to_teleport = (
        to_nodes.join(jump_probs, "dst")
        .groupBy("node", F.lit(_TELEPORT_NODE).alias("dst"))
        .agg(F.expr(f"sum(share * spread) / {node_count} AS share"))
    )
    return to_nodes.union(to_teleport)
