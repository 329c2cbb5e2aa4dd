"""Shard a corpus so that every repeated window can be found by indexing each shard independently.

A window is a fixed number of consecutive symbols (bytes or words). Its *anchor* is its minimizer:
the shorter substring within it that has the smallest hash (Schleimer, Wilkerson and Aiken, 2003).
Equal windows have equal anchors, and adjacent windows usually share one. The steps are:

1. Count anchors across the corpus. A window whose anchor occurs only once cannot be a duplicate.
2. Assign each remaining anchor a shard key (``home``) derived from one of its occurrences, and
   route each window by its anchor's key. Consecutive windows with the same key are merged into one
   *piece* of text, so a shared passage is shuffled roughly once rather than once per window.
3. Deduplicate identical pieces, keeping only the first and last, which is enough for the index to
   find their repeats. The copies in between are removed like the last, even if there are millions.
4. Handle skew. A very frequent anchor is a hot key (``crowded``) that would overload its shard, so
   its pieces are redistributed by repeating these steps with whole windows as anchors. This keeps
   shard size from growing with the corpus.

Hashes only determine which pieces are co-located. Collisions affect run time, never the result.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.arrays import (
    GOLDEN_RATIO_64,
    build_list_array,
    lengths_to_offsets,
    mark_run_starts,
    find_runs,
)
from fieldtally.llm.frames import (
    DOC_KEY,
    doc_key_columns,
    compute_partition_count,
    save_step,
    rebatch_by_bytes,
    spread,
    text_to_bytes,
    total,
)

_PIECE_KEY = [*DOC_KEY, "start"]
_PIECE_KEY_SCHEMA = "doc long, variant long, start int"
# Maximum windows per piece. The search is vectorized across pieces, so short ones balance the work.
_PIECE_WINDOWS = 2048
# Anchors first seen in the same block of this many windows share a shard key (one size per pass).
_HOME_WINDOWS, _SCATTERED_HOME_WINDOWS = 1536, 64
# Number of windows hashed per chunk.
_CHUNK_WINDOWS = 1 << 15
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class RepeatSearch:
    """Configuration that defines a repeat and how to detect repeats within a shard.

    ``split`` tokenizes bytes into symbols, ``join`` converts a slice of symbols back to bytes, and
    ``codes`` maps symbols to integers for hashing. ``mark`` takes a shard's pieces in corpus order
    and returns a mask over their ``build_shard_text`` output, flagging the start of each window to
    remove. ``rows_are_copies`` sets whether identical rows count as duplicates or as one document.
    """

    window: int
    anchor: int
    rows_are_copies: bool
    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    codes: Callable[[Sequence], np.ndarray]
    mark: Callable[[pa.Array, int], np.ndarray]
    shard_symbols: int
    crowd: int


def remove_repeats(docs: DataFrame, search: RepeatSearch, gap: bytes) -> DataFrame:
    """Remove repeated spans from each document.

    Returns one row per document with ``doc_id``, ``n_symbols``, ``n_removed``, ``spans`` (the
    maximal removed ranges) and ``kept`` (the remaining segments, joined by ``gap``).
    """
    texts = spread(docs).select(
        *doc_key_columns(), "doc_id", text_to_bytes().alias("content")
    )
    repeats = _find_repeated_windows(
        texts.select(*DOC_KEY, F.lit(0).alias("start"), "content"), search
    )
    repeats_by_doc = save_step(
        repeats.groupBy(DOC_KEY).agg(
            F.collect_set(F.struct("start", "windows")).alias("repeats")
        )
    )
    schema = (
        "doc_id long, n_symbols long, n_removed long, "
        "spans array<struct<start: long, end: long>>, kept binary"
    )
    return (
        texts.join(repeats_by_doc, DOC_KEY, "left")
        .select(
            F.col("doc_id").cast("long"),
            "content",
            F.sort_array("repeats").alias("repeats"),
        )
        .mapInArrow(partial(_remove_spans, search=search, gap=gap), schema)
    )


def _find_repeated_windows(texts: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return the window ranges to remove, each as a ``start`` offset and a ``windows`` count."""
    pieces = _assign_shards(texts, search, search.anchor, _HOME_WINDOWS, search.crowd)
    representatives, duplicates = _deduplicate_pieces(pieces, search.rows_are_copies)
    skewed = representatives.filter("crowded").select(*_PIECE_KEY, "content")
    resharded = _assign_shards(
        skewed, search, search.window, _SCATTERED_HOME_WINDOWS, crowd=None
    )
    resharded_representatives, resharded_duplicates = _deduplicate_pieces(
        resharded, search.rows_are_copies
    )

    pieces_to_index = representatives.filter("NOT crowded").unionByName(
        resharded_representatives
    )
    num_shards = compute_partition_count(
        total(pieces_to_index, F.col("windows") + search.window), search.shard_symbols
    )

    def search_shard(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, search)

    repeats = save_step(
        pieces_to_index.withColumn(
            "shard", F.pmod(F.xxhash64("home"), F.lit(num_shards))
        )
        .groupBy("shard")
        .applyInArrow(search_shard, f"{_PIECE_KEY_SCHEMA}, windows int")
    )
    return repeats.unionByName(duplicates).unionByName(resharded_duplicates)


def _assign_shards(
    texts: DataFrame,
    search: RepeatSearch,
    anchor: int,
    windows_per_block: int,
    crowd: int | None,
) -> DataFrame:
    """Return pieces with repeated anchors, with shard key ``home`` and skew flag ``crowded``."""
    range_fields = "first: int, windows: int"
    anchors = save_step(
        texts.mapInArrow(
            partial(_find_anchors, search=search, anchor=anchor),
            f"{_PIECE_KEY_SCHEMA}, anchors array<struct<{range_fields}, anchor: long, uses: int>>",
        )
    ).select(*_PIECE_KEY, F.inline("anchors"))

    block = F.expr(f"(start + first) DIV {windows_per_block}")
    location_key = F.shiftleft(F.xxhash64(*DOC_KEY), 24).bitwiseXOR(block)
    anchor_counts = anchors.groupBy("anchor").agg(
        F.sum("uses").alias("uses"), F.min(location_key).alias("place")
    )
    is_hot_key = F.lit(False) if crowd is None else F.col("uses") > crowd
    shard_keys = save_step(
        anchor_counts.filter("uses > 1").select(
            "anchor",
            F.when(is_hot_key, F.col("anchor")).otherwise(F.col("place")).alias("home"),
            is_hot_key.alias("crowded"),
        )
    )
    routes = save_step(
        anchors.join(shard_keys.hint("shuffle_hash"), "anchor")
        .groupBy(_PIECE_KEY)
        .agg(
            F.collect_set(F.struct("first", "windows", "home", "crowded")).alias(
                "routes"
            )
        )
    )
    return save_step(
        texts.join(routes, _PIECE_KEY)
        .withColumn("routes", F.sort_array("routes"))
        .mapInArrow(
            partial(_extract_pieces, search=search),
            f"{_PIECE_KEY_SCHEMA}, windows int, home long, crowded boolean, content binary",
        )
    )


def _deduplicate_pieces(
    pieces: DataFrame, rows_are_copies: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the first and last piece of each duplicate group, and the others' window ranges."""
    first_and_last = F.array(F.min(F.struct(*_PIECE_KEY)), F.max(F.struct(*_PIECE_KEY)))
    keep_both = F.lit(rows_are_copies) & (F.count("*") > 1)
    first_and_last = F.when(keep_both, first_and_last).otherwise(
        F.array_distinct(first_and_last)
    )
    dedup_keys = ["home", "crowded", "windows", "content"]
    grouped = pieces.groupBy(dedup_keys).agg(first_and_last.alias("ends"))
    representatives = save_step(grouped.select(F.inline("ends"), *dedup_keys))
    return representatives, pieces.join(representatives, _PIECE_KEY, "anti").select(
        *_PIECE_KEY, "windows"
    )


class _AnchorFinder:
    def __init__(self, window: int, anchor: int):
        self._window, self._anchor = window, anchor
        size = _CHUNK_WINDOWS + window
        self._powers = np.cumprod(np.full(size, GOLDEN_RATIO_64, np.uint64))
        self._inverses = np.cumprod(
            np.full(size, pow(GOLDEN_RATIO_64, -1, 2**64), np.uint64)
        )
        self._positions = np.arange(size, dtype=np.uint64)
        self._position_mask = np.uint64((1 << size.bit_length()) - 1)

    def stretches(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield same-anchor window runs as (starts, lengths, anchor hashes, occurrence counts)."""
        for offset in range(0, len(codes) - self._window + 1, _CHUNK_WINDOWS):
            hashes = self._hashes(
                codes[offset : offset + _CHUNK_WINDOWS + self._window - 1]
            )
            minimizers = self._least_in_each_window(hashes)
            first_windows = np.flatnonzero(mark_run_starts(minimizers))
            anchors = hashes[minimizers[first_windows] & self._position_mask].view(
                np.int64
            )
            # Periodic text repeats the same anchor at successive positions, so merge those runs.
            run_starts, occurrences = find_runs(anchors)
            bounds = np.append(first_windows[run_starts], len(minimizers))
            yield offset + bounds[:-1], bounds[1:] - bounds[:-1], anchors[
                run_starts
            ], occurrences

    def _hashes(self, codes: np.ndarray) -> np.ndarray:
        """Compute a polynomial rolling hash of each anchor-length substring using prefix sums."""
        prefix_sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self._powers[1 : len(codes) + 1], out=prefix_sums[1:])
        hashes = prefix_sums[self._anchor :] - prefix_sums[: -self._anchor]
        return hashes * self._inverses[: len(hashes)]

    def _least_in_each_window(self, hashes: np.ndarray) -> np.ndarray:
        """Return each window's minimum hash, with its position in the low bits.

        Including the position breaks ties in favour of the leftmost hash.
        """
        minima = hashes & ~self._position_mask | self._positions[: len(hashes)]
        covered = 1
        num_candidates = self._window - self._anchor + 1
        while covered < num_candidates:
            step = min(covered, num_candidates - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        return minima


def _find_anchors(
    batches: Iterator[pa.RecordBatch], search: RepeatSearch, anchor: int
) -> Iterator[pa.RecordBatch]:
    finder = _AnchorFinder(search.window, anchor)
    dtypes = {
        "first": np.int32,
        "windows": np.int32,
        "anchor": np.int64,
        "uses": np.int32,
    }
    for batch in rebatch_by_bytes(batches, "content", _BATCH_BYTES // 4):
        batch_chunks, counts = [], []
        for content in batch["content"].to_pylist():
            chunks = list(finder.stretches(search.codes(search.split(content))))
            batch_chunks += chunks
            counts.append(sum(len(chunk[0]) for chunk in chunks))
        if batch_chunks:
            columns = map(
                np.ndarray.astype,
                map(np.concatenate, zip(*batch_chunks)),
                dtypes.values(),
            )
            anchors = build_list_array(
                pa.StructArray.from_arrays(list(columns), list(dtypes)), counts
            )
            yield batch.select(_PIECE_KEY).append_column("anchors", anchors)


def _extract_pieces(
    batches: Iterator[pa.RecordBatch], search: RepeatSearch
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "content", _BATCH_BYTES):
        row_indices = batch["routes"].value_parent_indices().to_numpy()
        first_windows, window_counts, shard_keys, is_hot_key = (
            field.to_numpy(zero_copy_only=False)
            for field in batch["routes"].flatten().flatten()
        )
        # Merge contiguous routes (gaps and islands): they have equally many skipped windows before.
        run_starts, _ = find_runs(
            row_indices,
            shard_keys,
            is_hot_key,
            first_windows - lengths_to_offsets(window_counts)[:-1],
        )
        ends = first_windows[run_starts] + np.add.reduceat(window_counts, run_starts)

        piece_ranges = []
        contents = []
        current_row = None
        symbols = None
        for run_start, first, end in zip(
            run_starts.tolist(), first_windows[run_starts].tolist(), ends.tolist()
        ):
            if row_indices[run_start] != current_row:
                current_row = row_indices[run_start]
                symbols = search.split(batch["content"][current_row].as_py())
            for start in range(first, end, _PIECE_WINDOWS):
                count = min(_PIECE_WINDOWS, end - start)
                piece_ranges.append((run_start, start, count))
                contents.append(
                    search.join(symbols[start : start + count + search.window - 1])
                )

        run_starts, starts, counts = np.array(piece_ranges).T
        columns = _build_window_ranges(batch, row_indices[run_starts], starts, counts)
        yield pa.record_batch(
            {
                **columns,
                "home": shard_keys[run_starts],
                "crowded": is_hot_key[run_starts],
                "content": contents,
            }
        )


def _build_window_ranges(
    pieces: pa.Table | pa.RecordBatch,
    row_indices: np.ndarray,
    offsets: np.ndarray,
    window_counts: np.ndarray,
) -> dict:
    """Build the columns identifying window ranges from their offsets within rows of ``pieces``."""
    keys = pieces.select(_PIECE_KEY).take(row_indices)
    return {
        **{name: keys[name] for name in DOC_KEY},
        "start": (keys["start"].to_numpy() + offsets).astype(np.int32),
        "windows": window_counts.astype(np.int32),
    }


def _search_shard(shard: pa.Table, search: RepeatSearch) -> pa.Table:
    shard = shard.sort_by([(name, "ascending") for name in _PIECE_KEY])
    is_repeat = search.mark(shard["content"].combine_chunks(), search.window)
    starts, lengths = find_runs(is_repeat)
    starts, lengths = starts[is_repeat[starts]], lengths[is_repeat[starts]]
    piece_starts = lengths_to_offsets(shard["windows"].to_numpy() + search.window)
    row_indices = np.searchsorted(piece_starts, starts, "right") - 1
    return pa.table(
        _build_window_ranges(
            shard, row_indices, starts - piece_starts[row_indices], lengths
        )
    )


def _remove_spans(
    batches: Iterator[pa.RecordBatch], search: RepeatSearch, gap: bytes
) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in rebatch_by_bytes(batches, "content", _BATCH_BYTES):
        results = []
        for content, repeats in zip(
            batch["content"].to_pylist(), batch["repeats"].to_pylist()
        ):
            symbols = search.split(content)
            spans = _merge_window_spans(repeats or [], search.window)
            bounds = [0, *(bound for span in spans for bound in span), len(symbols)]
            segments = (
                symbols[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )
            cleaned = gap.join(search.join(segment) for segment in segments if segment)
            results.append(
                (len(symbols), sum(end - start for start, end in spans), spans, cleaned)
            )
        symbol_counts, removed_counts, spans, cleaned = zip(*results)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_symbols": pa.array(symbol_counts),
                "n_removed": pa.array(removed_counts),
                "spans": pa.array(spans, spans_type),
                "kept": pa.array(cleaned),
            }
        )


def _merge_window_spans(repeats: list[dict], window: int) -> list[tuple[int, int]]:
    """Convert sorted window ranges to symbol spans, merging overlapping and adjacent spans."""
    spans: list[tuple[int, int]] = []
    for repeat in repeats:
        start = repeat["start"]
        end = repeat["start"] + repeat["windows"] + window - 1
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans
