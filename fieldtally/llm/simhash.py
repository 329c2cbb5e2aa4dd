"""Near-duplicate detection with SimHash (Charikar, 2002) and an exact, tiled Hamming search.

Distinct fingerprints are grouped into tiles by popcount. The popcounts of two fingerprints within
the Hamming radius differ by at most that radius, so tile pairs further apart are pruned. The
remaining pairs are compared exhaustively with XOR and popcount.

That alone is quadratic, so large inputs are first bucketed by several bit masks (LSH bands). The
masks guarantee that every pair within the radius shares at least one bucket, so no edge is missed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fieldtally.llm.components import SpanningForest, with_components
from fieldtally.llm.frames import (
    DOC_KEY,
    doc_key_columns,
    compute_partition_count,
    save_step,
    spread,
    text_to_bytes,
    text_udf,
    pack_row,
)

_SEED = 42
# Pairs compared per NumPy call, sized to fit in the CPU cache.
_PAIR_BATCH_SIZE = 1 << 16


def fingerprint(text: Column | str = "text", shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash of a text's word shingles, including repeats, as a signed long.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than
    ``shingle_words`` forms a single shingle. A bit is set if it is set in more than half of the
    shingles' XXH64 hashes, so ties give 0. Null texts and texts without words have fingerprint 0.
    """
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return text_udf(compute, "long", batch_bytes=4 << 20)(text_to_bytes(text))


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    tile_rows: int = 4096,
    bucket_rows: int = 16384,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    Documents are connected if their fingerprints differ in at most ``radius`` bits, and
    ``component_id`` is the smallest id in the connected component. Texts without words have
    fingerprint 0 and are clustered like any other. Duplicate rows are preserved. ``component_id``
    is null only if all ids in the component are null. ``tile_rows`` and ``bucket_rows`` affect
    performance only.
    """
    clustered = _assign_components(docs, shingle_words, radius, tile_rows, bucket_rows)
    return clustered.selectExpr(
        "doc_id", "node AS fingerprint", "component_first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    tile_rows: int = 4096,
    bucket_rows: int = 16384,
) -> DataFrame:
    """Keep exactly one unmodified row, with the smallest id, per ``cluster_by_simhash`` cluster."""
    clustered = _assign_components(docs, shingle_words, radius, tile_rows, bucket_rows)
    is_canonical = "doc = component_first.doc AND variant = component_first.variant"
    canonical_keys = save_step(clustered.filter(is_canonical).select(DOC_KEY))
    keyed_docs = docs.select(*doc_key_columns(), pack_row())
    return (
        keyed_docs.join(canonical_keys, DOC_KEY, "semi")
        .dropDuplicates(DOC_KEY)
        .select("row.*")
    )


def find_hamming_edges(
    nodes: DataFrame, radius: int, tile_rows: int, bucket_rows: int
) -> DataFrame:
    """Return edges (``src``, ``dst``) that connect fingerprints within ``radius`` bits.

    The edges give the same connected components as the full set of matching pairs. ``nodes`` must
    contain distinct fingerprints in its ``node`` column.
    """
    bucket_bits = (compute_partition_count(nodes.count(), bucket_rows) - 1).bit_length()
    masks = F.array(
        *(F.lit(mask).cast("long") for mask in build_band_masks(bucket_bits, radius))
    )
    bucketed = nodes.select("node", F.explode(masks).alias("mask")).selectExpr(
        "node", "xxhash64(mask, node & mask) AS lane", "bit_count(node) AS ones"
    )
    group_sizes = save_step(bucketed.groupBy("lane", "ones").count())
    tiles = save_step(
        bucketed.join(group_sizes, ["lane", "ones"])
        .withColumn(
            "part", F.pmod(F.xxhash64("node"), F.ceil(F.col("count") / tile_rows))
        )
        .groupBy("lane", "ones", "part")
        .agg(F.collect_list("node").alias("members"))
    )
    other_tiles = tiles.toDF("lane", "other_ones", "other_part", "other_members")
    candidate_popcounts = F.explode(F.sequence("ones", F.col("ones") + radius))
    # Pair tiles by key before joining their members, to spread a skewed bucket (lane) across tasks.
    tile_pairs = (
        tiles.select("lane", "ones", "part", candidate_popcounts.alias("other_ones"))
        .join(other_tiles.drop("other_members"), ["lane", "other_ones"])
        .filter("ones < other_ones OR part <= other_part")
        .join(other_tiles, ["lane", "other_ones", "other_part"])
        .join(tiles, ["lane", "ones", "part"])
        .select("members", "other_members")
    )
    return tile_pairs.mapInArrow(
        partial(_compare_tiles, radius=radius), "src long, dst long"
    )


def build_band_masks(mask_bits: int, radius: int) -> list[int]:
    """Build band masks of about ``mask_bits`` bits each, as signed longs.

    Fingerprints within ``radius`` bits are equal under at least one mask. The 64 bits are split
    into blocks, of which at most ``radius`` can differ. Each combination of the remaining number of
    blocks gives one mask (Manku, Jain and Das Sarma, 2007).
    """
    feasible_counts = (
        count for count in (1, 2) if count * (64 // (radius + count)) >= mask_bits
    )
    blocks_per_mask = next(feasible_counts, 3)
    block_width = 64 // (radius + blocks_per_mask)
    block_mask = (1 << min(block_width, -(-mask_bits // blocks_per_mask))) - 1
    masks = {
        sum(block_mask << block * block_width for block in blocks)
        for blocks in combinations(range(radius + blocks_per_mask), blocks_per_mask)
    }
    return sorted(mask - (mask >> 63 << 64) for mask in masks)


def _assign_components(
    docs: DataFrame, shingle_words: int, radius: int, tile_rows: int, bucket_rows: int
) -> DataFrame:
    """Return each document's keys, fingerprint (``node``) and its component's smallest keys."""
    node = fingerprint("text", shingle_words).alias("node")
    fingerprints = save_step(spread(docs).select(*doc_key_columns(), "doc_id", node))
    first_doc = F.min(F.struct(*DOC_KEY, "doc_id")).alias("first")
    nodes = save_step(fingerprints.groupBy("node").agg(first_doc))
    edges = find_hamming_edges(nodes, radius, tile_rows, bucket_rows)
    return fingerprints.join(
        save_step(with_components(nodes, edges).drop("first")), "node"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.to_pylist()):
        words = text.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        majority_bits[row] = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile_pair in zip(*batch.columns):
            left, right = (tile.values.to_numpy().view(np.uint64) for tile in tile_pair)
            forest = SpanningForest(len(left) + len(right))
            chunk_size = max(1, _PAIR_BATCH_SIZE // len(right))
            for start in range(0, len(left), chunk_size):
                matches = (
                    np.bitwise_count(left[start : start + chunk_size, None] ^ right)
                    <= radius
                )
                if matches.any():
                    rows, columns = np.divmod(np.flatnonzero(matches), len(right))
                    forest.link(start + rows, len(left) + columns)
            members = np.concatenate((left, right)).view(np.int64)
            roots = members[forest.roots]
            if (non_root := members != roots).any():
                yield pa.record_batch(
                    {"src": members[non_root], "dst": roots[non_root]}
                )
