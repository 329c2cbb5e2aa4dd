"""Operators for (``node``, ``parent``) hierarchies of any depth, which may contain cycles.

Nodes are unique, and a parent is a node or null. The operators use pointer jumping: each node holds
an ancestor pointer, ``ahead``, and each pass follows four pointers to quadruple its distance. A
chain of length n therefore takes log4(n) passes over one row per node, whereas a transitive closure
would take n passes and up to n^2 rows. Only internal nodes take part in the passes; the far more
numerous leaves are handled in a single step before or after.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.sources.scratch import materialize

_HOPS = 4


def find_roots(edges: DataFrame) -> DataFrame:
    """Find each ``node``'s ``root`` and ``depth``; both are null if its path ends in a cycle."""
    edges = materialize(edges.select("node", "parent"))
    internal = edges.join(
        edges.select(F.col("parent").alias("node")).distinct(), "node", "semi"
    )
    parents = _resolve_roots(internal).withColumnRenamed("node", "parent")
    return edges.join(parents, "parent", "left").selectExpr(
        "node",
        "IF(parent IS NULL, node, root) AS root",
        "IF(parent IS NULL, 0, depth + 1) AS depth",
    )


def _resolve_roots(edges: DataFrame) -> DataFrame:
    state = materialize(
        edges.selectExpr(
            "node",
            "coalesce(parent, node) AS ahead",
            "bigint(parent IS NOT NULL) AS steps",
            "parent IS NULL AS rooted",
        )
    )
    stride, converged = 1, False
    while not converged:
        stride *= _HOPS
        next_hop = state.toDF("ahead", "further", "more_steps", "ends")
        unresolved = state.filter("NOT rooted")
        for _ in range(_HOPS - 1):
            unresolved = unresolved.join(next_hop, "ahead").selectExpr(
                "node",
                "further AS ahead",
                "steps + more_steps AS steps",
                "ends AS rooted",
            )
        state = materialize(state.filter("rooted").union(unresolved))
        # All depths below ``stride`` are resolved. If the last level is empty, no deeper one exists.
        converged = state.filter(f"rooted AND steps = {stride - 1}").isEmpty()
    return state.selectExpr(
        "node", "IF(rooted, ahead, NULL) AS root", "IF(rooted, steps, NULL) AS depth"
    )


def aggregate_descendants(edges: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Sum ``value_cols`` over the descendants of each internal ``node``.

    ``children`` counts direct children and ``height`` is the distance to the farthest descendant.
    No node is counted twice or as its own descendant, even in a cycle.
    """
    edges = materialize(edges.select("node", "parent", *value_cols))
    child_totals = edges.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("children"), *(F.sum(col).alias(col) for col in value_cols)
    )
    node_values = edges.selectExpr(
        "node", "parent", *(f"{col} AS own_{col}" for col in value_cols)
    )
    # Internal nodes carry their children's totals, so their subtree sums cover all descendants.
    internal = materialize(node_values.join(child_totals, "node"))
    totals = _aggregate_subtrees(internal, value_cols)
    if num_cycle_nodes := totals.filter("on_loop").count():
        cycle_totals = _aggregate_cycles(internal, totals, num_cycle_nodes, value_cols)
        totals = (
            totals.filter("NOT on_loop")
            .select(cycle_totals.columns)
            .union(cycle_totals)
        )
    return totals.join(internal.drop(*value_cols), "node").selectExpr(
        "node",
        "children",
        "IF(on_loop, height, height + 1) AS height",
        *(f"IF(on_loop, {col} - own_{col}, {col}) AS {col}" for col in value_cols),
    )


def _aggregate_subtrees(edges: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Compute each node's subtree ``height`` and inclusive sums; both are invalid if ``on_loop``.

    Each node holds the sums of all nodes fewer than ``stride`` levels below it. A pass propagates
    them to the ancestors one, two and three strides above.
    """
    state = edges.selectExpr(
        "node", "parent", "parent AS ahead", "0L AS height", *value_cols
    )
    stride, converged = 1, False
    while not converged:
        paths = state.withColumnRenamed("ahead", "hop_1")
        for hop in range(1, _HOPS):
            next_hop = state.selectExpr(
                f"node AS hop_{hop}", f"ahead AS hop_{hop + 1}"
            ).dropna()
            paths = paths.join(next_hop, f"hop_{hop}", "left")
        receivers = F.array("node", *(f"hop_{hop}" for hop in range(1, _HOPS)))
        state = materialize(
            paths.select("*", F.posexplode(receivers).alias("hop", "receiver"))
            .filter("receiver IS NOT NULL")
            .groupBy(F.col("receiver").alias("node"))
            .agg(
                F.expr("max(IF(hop = 0, parent, NULL)) AS parent"),
                F.expr(f"max(IF(hop = 0, hop_{_HOPS}, NULL)) AS ahead"),
                F.expr(f"max(height + hop * {stride}L) AS height"),
                *(F.try_sum(col).alias(col) for col in value_cols),
            )
        )
        stride *= _HOPS
        # Heights are capped at stride - 1. If none is just below the cap, only cycles reached it.
        converged = state.filter(F.col("height") == stride - 2).isEmpty()
    return state.withColumn("on_loop", F.col("height") == stride - 1)


def _aggregate_cycle_subtrees(
    internal: DataFrame, totals: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Compute each cycle node's ``height`` and sums, without propagating along the cycle."""
    cyclic = internal.join(totals.filter("on_loop"), "node", "semi")
    # One child is the node's predecessor in the cycle; any other makes the height at least 1.
    base = cyclic.selectExpr(
        "node", "parent", "bigint(children > 1) AS height", *value_cols
    )
    trees = totals.filter("NOT on_loop").selectExpr(
        "parent AS node", "NULL", "height + 2", *value_cols
    )
    return (
        base.union(trees.join(cyclic, "node", "semi"))
        .groupBy("node")
        .agg(
            F.max("parent").alias("parent"),
            F.max("height").alias("height"),
            *(F.sum(col).alias(col) for col in value_cols),
        )
    )


def _aggregate_cycles(
    internal: DataFrame,
    totals: DataFrame,
    num_cycle_nodes: int,
    value_cols: Sequence[str],
) -> DataFrame:
    """Compute each cycle node's longest incoming path and the sums over its cycle and subtrees.

    A subtree attached j hops ahead is ``length - j`` hops behind, so the longest path is the cycle
    length plus the maximum ``height - j``. That maximum, ``surplus``, is found with the cycle id.
    """
    cycle_subtrees = materialize(
        _aggregate_cycle_subtrees(internal, totals, value_cols)
    )
    parents = cycle_subtrees.selectExpr("node AS parent", "height - 1 AS surplus")
    state = (
        cycle_subtrees.select("node", "parent")
        .join(parents, "parent")
        .selectExpr("node", "parent AS ahead", "parent AS loop_id", "surplus")
    )
    stride, converged = 1, False
    while not converged:
        next_hop = state.toDF("ahead", "further", "further_id", "further_surplus")
        paths = state.selectExpr("*", "loop_id AS former_id")
        for hop in range(1, _HOPS):
            paths = paths.join(next_hop, "ahead").selectExpr(
                "node",
                "further AS ahead",
                "least(loop_id, further_id) AS loop_id",
                f"greatest(surplus, further_surplus - {hop * stride}) AS surplus",
                "former_id",
            )
        stride *= _HOPS
        paths = materialize(paths)
        converged = (
            stride >= num_cycle_nodes or paths.filter("loop_id != former_id").isEmpty()
        )
        state = paths.drop("former_id")

    cycle_members = cycle_subtrees.join(state, "node")
    cycle_totals = cycle_members.groupBy("loop_id").agg(
        F.count("*").alias("length"), *(F.sum(col).alias(col) for col in value_cols)
    )
    return state.join(materialize(cycle_totals), "loop_id").selectExpr(
        "node", "true AS on_loop", "length + surplus AS height", *value_cols
    )
