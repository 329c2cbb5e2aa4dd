"""Test skew-handling and iterative operators against brute-force results on skewed input."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldtally.operators.cooccurrence import (
    build_shared_member_edges,
    find_cooccurring_pairs,
)
from fieldtally.operators.graph import connected_components, page_rank
from fieldtally.operators.hierarchy import find_roots, aggregate_descendants
from fieldtally.operators.sequences import add_running_sums
from tests.support import collect_row_counts

pytestmark = pytest.mark.side_by_side


def make_df(spark, rows, *columns):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=list(columns))
    )


def test_running_sums_are_correct_for_large_and_small_groups(spark):
    rng = random.Random(1)
    keys = [None] * 90 + ["hot"] * 120 + ["small"] * 10
    rows = [(key, rng.randrange(-20, 20), rng.randrange(-5, 9)) for key in keys]

    result = add_running_sums(
        make_df(spark, rows, "key", "step", "value"),
        ["key"],
        ["step"],
        {"sum": F.col("value")},
        block=F.floor(F.col("step") / 7),
        max_window_rows=50,
    )

    def reference_sums(key, step, _) -> list[int]:
        frames = [(step, step), (-99, step), (-99, 99)]
        return [
            sum(v for k, s, v in rows if k == key and low <= s <= high)
            for low, high in frames
        ]

    assert collect_row_counts(result) == Counter(
        (*row, *reference_sums(*row)) for row in rows
    )


def test_cooccurrence_counts_are_exact_for_any_basket_size(spark):
    rng = random.Random(2)
    sizes = [60, 30, 30, 12, 9, 5] + [rng.randint(1, 4) for _ in range(80)]
    baskets = [sorted(rng.sample(range(60), size)) for size in sizes]
    basket_items = [
        (basket, item) for basket, items in enumerate(baskets) for item in items
    ]

    result = find_cooccurring_pairs(
        make_df(spark, basket_items, "basket", "item"), tile_items=4
    )

    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    assert collect_row_counts(result) == Counter(
        (*pair, n) for pair, n in pair_counts.items() if n >= 2
    )


def reference_connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for src, dst in edges:
        merged = frozenset(
            {src, dst, *component_by_node.get(src, ()), *component_by_node.get(dst, ())}
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_shared_member_edges_preserve_connectivity_without_all_pairs(spark):
    rng = random.Random(3)
    members = defaultdict(set)
    for group in range(300):
        members[group] |= {0, *rng.sample(range(3, 200), 3)}
    for group in range(100):
        members[group] |= {1, 2}
    members[300] = set(range(150, 900))
    memberships = [(group, member) for group in members for member in members[group]]

    edges = build_shared_member_edges(
        make_df(spark, memberships, "g", "m"), "g", "m"
    ).collect()

    pairwise_edges = [
        (a, b) for a, b in combinations(members, 2) if len(members[a] & members[b]) >= 2
    ]
    assert reference_connected_components(edges) == reference_connected_components(
        pairwise_edges
    )
    assert len(edges) < len(memberships) < len(pairwise_edges)


def test_connected_components_of_long_path_star_and_pair(spark):
    path = random.Random(4).sample(range(100), 100)
    edges = [
        *pairwise(path),
        *((500, leaf) for leaf in range(200, 300)),
        (901, 900),
        (900, 901),
    ]

    result = connected_components(make_df(spark, [*edges, (7000, 7000)], "src", "dst"))

    expected = (
        (node, min(nodes), len(nodes))
        for nodes in reference_connected_components(edges)
        for node in nodes
    )
    assert collect_row_counts(result) == Counter(expected)


def test_page_rank_matches_reference_implementation(spark):
    edges = [("a", "b", 3), ("a", "end", 1), ("b", "a", 2), ("start", "b", 5)]
    out_weight = {"a": 4, "b": 2, "start": 5, "end": 0}
    scores = dict.fromkeys(out_weight, 1 / 4)
    for _ in range(3):
        contributions = dict.fromkeys(scores, scores["end"] / 4)
        for src, dst, weight in edges:
            contributions[dst] += scores[src] * weight / out_weight[src]
        scores = {node: 0.15 / 4 + 0.85 * contributions[node] for node in scores}

    result = page_rank(make_df(spark, edges, "src", "dst", "weight"), iterations=3)

    assert dict(result.select("node", "score").collect()) == pytest.approx(
        scores, rel=1e-12
    )


@pytest.fixture(scope="module")
def parents() -> dict[int, int | None]:
    """Return a node-to-parent mapping for a test hierarchy.

    Contains a 70-node chain, cycles of length 37, 5 and 2, randomly attached subtrees,
    a high fan-out node and an isolated node.
    """
    rng = random.Random(5)
    parent_by_node = {node: node - 1 if node else None for node in range(70)}
    for start, length in ((100, 37), (200, 5), (300, 2)):
        cycle = rng.sample(range(start, start + length), length)
        parent_by_node |= dict(pairwise([*cycle, cycle[0]]))
    for node in range(400, 520):
        parent_by_node[node] = rng.choice(
            [list(parent_by_node)[-1], rng.choice(list(parent_by_node))]
        )
    return parent_by_node | dict.fromkeys(range(600, 700), 30) | {999: None}


def reference_ancestors(parents, node) -> list[int]:
    """Return the node followed by its distinct ancestors, nearest first."""
    path = [node]
    while parents[path[-1]] is not None and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def test_finds_roots_and_detects_cycles(spark, parents):
    paths = [reference_ancestors(parents, node) for node in parents]
    expected = [
        (
            (path[0], path[-1], len(path) - 1)
            if parents[path[-1]] is None
            else (path[0], None, None)
        )
        for path in paths
    ]
    edges_df = make_df(spark, parents.items(), "node", "parent")
    assert collect_row_counts(find_roots(edges_df)) == Counter(expected)


def test_descendants_are_counted_once_even_with_cycles(spark, parents):
    descendant_depths = defaultdict(dict)
    for node in parents:
        for depth, ancestor in enumerate(
            reference_ancestors(parents, node)[1:], start=1
        ):
            descendant_depths[ancestor][node] = depth
    edges_df = make_df(spark, parents.items(), "node", "parent").withColumn(
        "value", F.col("node")
    )

    result = aggregate_descendants(edges_df, ["value"])

    assert collect_row_counts(result) == Counter(
        (ancestor, Counter(depth.values())[1], max(depth.values()), sum(depth))
        for ancestor, depth in descendant_depths.items()
    )
