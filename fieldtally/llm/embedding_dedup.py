"""Cluster near-duplicate embeddings using learned binary codes and exact cosine reranking.

Candidate pairs come from Hamming-space hash tables. Identical vectors are deduplicated and weighted
by their count. The tables hold only codes; full vectors are joined back only for codes that have a
candidate. Large buckets are split into tiles, and each pair of tiles is an independent unit of work
called a *cell*. Cells emit link counts and a spanning forest rather than every matching pair.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.arrays import (
    build_list_array,
    get_byte_view,
    list_lengths,
    flatten_lists,
    slice_by_size,
    concat_ranges,
)
from fieldtally.llm.binary_codes import (
    BinaryCoder,
    fit_coder,
    rescale_vectors,
    normalize_vectors,
)
from fieldtally.llm.components import SpanningForest, with_components
from fieldtally.llm.frames import save_step

_BUCKET_KEYS = ["label", "dimension", "table", "key"]
_CELL_KEYS = [*_BUCKET_KEYS, "tile", "other_tile"]
_PAIR_BATCH_SIZE = 1 << 13


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    num_tables: int = 32,
    recall: float = 0.98,
    sample_rows: int = 8192,
    tile_rows: int = 512,
) -> DataFrame:
    """Cluster rows within each ``label`` by the cosine similarity of their ``embedding``.

    Rows are linked if their similarity is at least ``min_cosine``. Return one row per vector with
    ``vec_id``, ``n_links``, ``component_id`` (the smallest ID in its connected component) and
    ``kept`` (whether ``vec_id`` equals ``component_id``).

    Pairs below the threshold are never linked. ``recall`` is the fraction of pairs found exactly at
    the threshold; nearly all closer pairs are found. The codes are fitted on at most
    ``sample_rows`` vectors, but every vector is indexed. Increasing ``num_tables`` allows wider
    keys and therefore smaller buckets, which helps above roughly ten million vectors per label.

    A row has no links if its label is null, or if its vector is null, empty, zero, or has a null or
    non-finite element. Vectors of different dimensions are never linked. Each row counts as a
    separate vector, so duplicate rows link to each other and get the same result. ``component_id``
    is null only if every ID in the component is null.
    """
    input_df = embeddings.select("vec_id", "label", "embedding")
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    is_valid = F.coalesce(is_valid, F.lit(False))
    vectors = save_step(
        input_df.filter(is_valid)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    coder = fit_coder(
        _sample_vectors(vectors, sample_rows), min_cosine, num_tables, recall
    )
    edges = _find_similarity_edges(vectors, coder, min_cosine, tile_rows)

    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    components = save_step(
        with_components(vectors, edges.selectExpr("node AS src", "root AS dst"))
        .join(degrees, "node", "left")
        .withColumn("n_links", F.zeroifnull("links") + F.col("copies") - 1)
    )
    clustered_df = input_df.filter(is_valid).join(components, ["label", "embedding"])
    return (
        clustered_df.selectExpr("vec_id", "n_links", "component_first AS component_id")
        .union(input_df.filter(~is_valid).selectExpr("vec_id", "0L", "vec_id"))
        .withColumn("component_id", F.col("component_id").cast("long"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _sample_vectors(vectors: DataFrame, sample_rows: int) -> np.ndarray:
    """Sample and order vectors by hash, keeping those with the sample's most common dimension."""
    row_hash = F.xxhash64("label", "embedding")
    sampled_df = vectors.filter(
        F.pmod(row_hash, F.lit(max(1, vectors.count()))) < sample_rows
    )
    sample = (
        sampled_df.orderBy(row_hash)
        .limit(sample_rows)
        .select("embedding")
        .toArrow()["embedding"]
    )
    if not len(sample):
        return np.ones((1, 1))
    lengths = list_lengths(sample)
    dimension = np.bincount(lengths).argmax()
    return flatten_lists(sample.filter(lengths == dimension)).reshape(-1, dimension)


def _find_similarity_edges(
    vectors: DataFrame, coder: BinaryCoder, min_cosine: float, tile_rows: int
) -> DataFrame:
    """Return each linked ``node`` per cell, with its ``links`` count and spanning tree ``root``."""
    nodes = vectors.select(
        "node", "label", F.size("embedding").alias("dimension"), "embedding"
    )
    schema = f"{nodes.drop('embedding').schema.toDDL()}, keys array<int>, code binary"
    codes = save_step(nodes.mapInArrow(partial(_encode, coder=coder), schema))
    entries = codes.select("*", F.posexplode("keys").alias("table", "key")).drop("keys")
    cells = _group_by_cell(_assign_tiles(entries, tile_rows), "node", "code")
    candidates = cells.mapInArrow(
        partial(_filter_candidates, coder=coder), cells.schema
    )
    members = candidates.select(*_CELL_KEYS, F.inline("members")).join(
        vectors.drop("label"), "node"
    )
    return save_step(
        _group_by_cell(members, "node", "code", "copies", "embedding").mapInArrow(
            partial(_rerank, coder=coder, min_cosine=min_cosine),
            "node long, links long, root long",
        )
    )


def _assign_tiles(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Assign each entry a tile and replicate it to that tile's cells. Drop singleton buckets."""
    bucket_sizes = save_step(entries.groupBy(_BUCKET_KEYS).count().filter("count > 1"))
    num_tiles = F.ceil(F.col("count") / tile_rows)
    return (
        entries.join(bucket_sizes, _BUCKET_KEYS)
        .withColumn("own", F.pmod(F.xxhash64("node"), num_tiles))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumn("tile", F.least("own", "partner"))
        .withColumn("other_tile", F.greatest("own", "partner"))
        .withColumn("second", F.col("own") > F.col("partner"))
    )


def _group_by_cell(entries: DataFrame, *columns: str) -> DataFrame:
    """Collect each cell's entries into a ``members`` array, sorted by tile."""
    members = F.sort_array(F.collect_list(F.struct("second", *columns)))
    return entries.groupBy(_CELL_KEYS).agg(members.alias("members"))


def _split_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        dimensions = batch["dimension"].to_numpy()
        for dimension in np.unique(dimensions):
            yield dimension, batch.filter(dimensions == dimension)


def _encode(
    batches: Iterator[pa.RecordBatch], coder: BinaryCoder
) -> Iterator[pa.RecordBatch]:
    for dimension, batch in _split_by_dimension(batches):
        keys = coder.keys(
            normalize_vectors(flatten_lists(batch["embedding"]).reshape(-1, dimension))
        )
        key_lists = build_list_array(
            keys.astype(np.int32).ravel(), np.full(len(keys), coder.tables)
        )
        yield (
            batch.drop_columns("embedding")
            .append_column("keys", key_lists)
            .append_column("code", pa.array(map(np.ndarray.tobytes, keys), pa.binary()))
        )


def _generate_candidate_pairs(
    cells: pa.RecordBatch, coder: BinaryCoder
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield member pairs within the Hamming radius, only for the first table where they collide."""
    members = cells["members"].flatten()
    cell_sizes = list_lengths(cells["members"])
    keys = (
        get_byte_view(members.field("code"))
        .view(coder.key_type)
        .reshape(-1, coder.tables)
    )
    in_second_tile = members.field("second").to_numpy(zero_copy_only=False)
    cell_idx = np.repeat(np.arange(len(cell_sizes)), cell_sizes)
    member_idx = np.arange(len(members))
    table_ids = cells["table"].to_numpy()[cell_idx]
    cell_ends = np.cumsum(cell_sizes)[cell_idx]

    # Pair each member with a suffix of its cell: all later members in a single-tile cell, or the
    # whole second tile for a first-tile member of a two-tile cell.
    is_single_tile = (cells["tile"].to_numpy() == cells["other_tile"].to_numpy())[
        cell_idx
    ]
    second_tile_sizes = np.bincount(
        cell_idx[in_second_tile], minlength=len(cell_sizes)
    )[cell_idx]
    pair_counts = np.where(
        is_single_tile, cell_ends - member_idx - 1, second_tile_sizes * ~in_second_tile
    )
    for chunk in slice_by_size(pair_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(member_idx[chunk], pair_counts[chunk])
        right = concat_ranges(cell_ends[chunk] - pair_counts[chunk], pair_counts[chunk])
        bit_diffs = keys.take(left, axis=0) ^ keys.take(right, axis=0)
        pair_idx = np.flatnonzero((bit_diffs == 0).argmax(axis=1) == table_ids[left])
        pair_idx = pair_idx[
            np.bitwise_count(bit_diffs[pair_idx]).sum(axis=1) <= coder.radius
        ]
        yield left[pair_idx], right[pair_idx]


def _filter_candidates(
    batches: Iterator[pa.RecordBatch], coder: BinaryCoder
) -> Iterator[pa.RecordBatch]:
    for cells in batches:
        members = cells["members"].flatten()
        is_candidate = np.zeros(len(members), bool)
        for left, right in _generate_candidate_pairs(cells, coder):
            is_candidate[left] = is_candidate[right] = True
        cell_idx = cells["members"].value_parent_indices().to_numpy()[is_candidate]
        candidates = build_list_array(
            members.filter(is_candidate), np.bincount(cell_idx, minlength=len(cells))
        )
        yield cells.select(_CELL_KEYS).append_column("members", candidates).take(
            np.unique(cell_idx)
        )


def _rerank(
    batches: Iterator[pa.RecordBatch], coder: BinaryCoder, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for dimension, cells in _split_by_dimension(batches):
        members = cells["members"].flatten()
        nodes, weights = (members.field(name).to_numpy() for name in ("node", "copies"))
        vectors = rescale_vectors(
            flatten_lists(members.field("embedding")).reshape(-1, dimension)
        )
        norms = np.linalg.norm(vectors, axis=1)
        degrees = np.zeros(len(nodes), np.int64)
        forest = SpanningForest(len(nodes))
        for left, right in _generate_candidate_pairs(cells, coder):
            dot_products = np.einsum("ij,ij->i", vectors[left], vectors[right])
            is_similar = dot_products / (norms[left] * norms[right]) >= min_cosine
            left, right = left[is_similar], right[is_similar]
            np.add.at(degrees, left, weights[right])
            np.add.at(degrees, right, weights[left])
            forest.link(left, right)
        linked_idx = np.flatnonzero(degrees)
        roots = nodes[forest.roots[linked_idx]]
        yield pa.record_batch(
            {"node": nodes[linked_idx], "links": degrees[linked_idx], "root": roots}
        )
