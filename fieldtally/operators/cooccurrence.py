"""Find repeated co-occurrences without a full self-join of every large group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.sources.scratch import materialize

# Baskets up to this size are self-joined directly; larger ones are split into tiles of this size.
TILE_ITEMS = 128


def find_cooccurring_pairs(
    basket_items: DataFrame, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return pairs ``item_a < item_b`` that share at least two baskets, counted in ``together``.

    ``basket_items`` must hold distinct (``basket``, ``item``) rows and is scanned several times.
    The result is exact for any basket size. A pair that shares two baskets still shares one after
    each item is excluded from its largest basket, so the very largest baskets generate no pairs.
    A pair's count is then at most one too low, which a final lookup corrects.
    """
    sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = materialize(sizes.filter(F.col("size") > tile_items))
    if large_baskets.isEmpty():
        return _count_pairs(_pairs(basket_items)).filter("together >= 2")

    small_basket_items = basket_items.join(large_baskets, "basket", "anti")
    large_basket_items = materialize(basket_items.join(large_baskets, "basket"))
    excluded = materialize(
        large_basket_items.groupBy("item").agg(
            F.max(F.struct("size", "basket")).alias("largest")
        )
    )
    remaining = large_basket_items.join(excluded, "item").filter(
        "basket != largest.basket"
    )
    # Of a pair's two excluded baskets, only the smaller can contain both items.
    return (
        _count_pairs(
            _pairs(small_basket_items).union(
                _generate_tiled_pairs(remaining, tile_items)
            )
        )
        .join(excluded.toDF("item_a", "largest_a"), "item_a", "left")
        .join(excluded.toDF("item_b", "largest_b"), "item_b", "left")
        .withColumn("smaller", F.least("largest_a", "largest_b"))
        .selectExpr(
            "*", "smaller.basket", "IF(smaller = largest_a, item_b, item_a) AS item"
        )
        .join(large_basket_items, ["basket", "item"], "left")
        .selectExpr("item_a", "item_b", "together + int(size IS NOT NULL) AS together")
        .filter("together >= 2")
    )


def _pairs(basket_items: DataFrame) -> DataFrame:
    left, right = (
        basket_items.selectExpr("basket", f"item AS item_{side}") for side in "ab"
    )
    return (
        left.join(right, "basket").filter("item_a < item_b").select("item_a", "item_b")
    )


def _generate_tiled_pairs(basket_items: DataFrame, tile_items: int) -> DataFrame:
    """Generate item pairs for large baskets, partitioning the work by tile pair."""
    tile = F.expr(f"pmod(hash(item), ceil(size / {tile_items})) AS tile")
    tiles = basket_items.groupBy("basket", tile).agg(
        F.collect_list("item").alias("items")
    )
    num_partitions = int(
        basket_items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        tiles.toDF("basket", "tile_a", "items_a")
        .join(tiles.toDF("basket", "tile_b", "items_b"), "basket")
        .filter("tile_a <= tile_b")
        .repartition(num_partitions, "basket", "tile_a", "tile_b")
        .withColumn("a", F.explode("items_a"))
        .withColumn("b", F.explode("items_b"))
        .filter("tile_a < tile_b OR a < b")
        .selectExpr("least(a, b) AS item_a", "greatest(a, b) AS item_b")
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("together"))


def build_shared_member_edges(
    memberships: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Build edges (``src``, ``dst``) that connect groups sharing at least two members.

    ``memberships`` must be distinct and non-null, and is scanned several times. Two groups and two
    shared members form a 4-cycle. Each cycle is enumerated only from its highest-degree node
    (Chiba and Nishizeki, 1985), which avoids generating pairs through very high-degree members or
    groups. Groups that share the same two members are linked as a star rather than a clique, which
    preserves connectivity with far fewer edges.
    """
    member_degrees = materialize(
        memberships.groupBy(member_col).count().filter("count > 1")
    )
    shared = memberships.join(
        member_degrees.toDF(member_col, "member_degree"), member_col
    )
    group_degrees = materialize(shared.groupBy(group_col).count().filter("count > 1"))
    edges = shared.join(
        group_degrees.toDF(group_col, "group_degree"), group_col
    ).selectExpr(
        f"struct(group_degree AS degree, true AS is_group, {group_col} AS id) AS one",
        f"struct(member_degree AS degree, false AS is_group, {member_col} AS id) AS other",
    )
    arcs = materialize(edges).selectExpr(
        "stack(2, one, other, other, one) AS (middle, corner)"
    )
    paths = (
        arcs.filter("corner > middle")
        .withColumnRenamed("corner", "top")
        .join(arcs, "middle")
        .filter("corner < top")
        .selectExpr(
            "top.is_group",
            "top.id AS top",
            "corner.id AS corner",
            "middle.id AS middle",
        )
    )
    path_keys = ["is_group", "top", "corner"]
    cycles = materialize(
        paths.groupBy(*path_keys)
        .agg(F.count("*").alias("paths"), F.min("middle").alias("anchor"))
        .filter("paths > 1")
    )
    endpoint_edges = cycles.filter("is_group").select("top", "corner")
    midpoint_edges = (
        paths.filter("NOT is_group").join(cycles, path_keys).select("middle", "anchor")
    )
    return endpoint_edges.union(midpoint_edges).toDF("src", "dst")
