"""Detect and remove documents that contain exact or approximate matches of benchmark text."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.arrays import get_byte_view, lengths_to_offsets
from fieldtally.llm.frames import (
    DOC_KEY,
    doc_key_columns,
    compute_partition_count,
    save_step,
    rebatch_by_bytes,
    spread,
    total,
    sanitize_utf8,
    pack_row,
)
from fieldtally.llm.qgrams import QGramIndex, choose_qgram_size

_MATCH_COLUMNS = ["item_id", "passage", "edits", "start", "end"]
_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class ContaminationRule:
    """Criteria for deciding whether a document contains a benchmark item.

    Texts are lowercased and runs of ASCII whitespace are collapsed to one space before comparison.
    Each item is split into equal passages of at least ``passage_chars``, plus one overlapping each
    boundary; a shorter item is a single passage. A document matches if it contains any passage with
    at most ``max_edit_ratio`` edits per character. This covers every match of the whole item, as
    well as excerpts. Items shorter than ``min_item_chars`` are skipped because they would match by
    chance.

    ``q`` (the q-gram size) and ``index_chars`` (the number of benchmark characters indexed per
    corpus scan) affect only runtime and memory usage.
    """

    max_edit_ratio: float = 0.1
    passage_chars: int = 100
    min_item_chars: int = 20
    q: int = 8
    index_chars: int = 1_000_000

    def __post_init__(self):
        if not 0 <= self.max_edit_ratio < 1:
            raise ValueError("max_edit_ratio must be at least 0 and below 1")

    def passages(self, length: int) -> list[slice]:
        if length < max(1, self.min_item_chars):
            return []
        num_strides = 2 * max(1, length // self.passage_chars)
        offsets = [length * i // num_strides for i in range(num_strides + 1)]
        return list(map(slice, offsets, offsets[2:]))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return one row per document with its ``doc_id`` and sorted ``matches`` (empty if none).

    ``benchmark`` must have an integer ``item_id`` column and a ``text`` column. Each match holds
    the ``item_id``, the ``passage`` index, the minimum edit distance (``edits``), and the ``start``
    and exclusive ``end`` of the first occurrence at that distance, as zero-based character offsets
    into the original text.

    Null and empty texts in either input never match, and an empty benchmark produces no matches.
    Duplicate documents each get a row, benchmark items are deduplicated, and IDs may be null.
    """
    matches = F.sort_array(F.collect_set(F.struct(*_MATCH_COLUMNS))).alias("matches")
    matches_by_doc = save_step(
        _find_matches(docs, benchmark, rule).groupBy(DOC_KEY).agg(matches)
    )
    return (
        docs.select(*doc_key_columns(), "doc_id")
        .join(matches_by_doc, DOC_KEY, "left")
        .select("doc_id", F.coalesce("matches", F.array()).alias("matches"))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop rows for which ``find_contamination`` reports a match, leaving the rest unchanged."""
    matched_keys = save_step(
        _find_matches(docs, benchmark, rule).select(DOC_KEY).distinct()
    )
    return (
        docs.select(*doc_key_columns(), pack_row())
        .join(matched_keys, DOC_KEY, "anti")
        .select("row.*")
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return all matches keyed by ``DOC_KEY``, scanning the corpus once per benchmark partition."""
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_utf8().alias("text")
    ).distinct()
    passages = save_step(
        items.mapInArrow(
            partial(_split_passages, rule=rule),
            "item_id long, passage long, content string, budget long, q long",
        )
    )
    texts = spread(docs).select(*doc_key_columns(), sanitize_utf8().alias("text"))
    num_partitions = compute_partition_count(
        total(passages, F.length("content")), rule.index_chars
    )
    partition_expr = F.pmod(F.xxhash64(*passages.columns), F.lit(num_partitions))
    schema = ", ".join(f"{name} long" for name in DOC_KEY + _MATCH_COLUMNS)
    match_dfs = []
    for partition_id in range(num_partitions):
        searcher = _PassageSearcher(
            passages.filter(partition_expr == partition_id).toArrow()
        )
        match_dfs.append(save_step(texts.mapInArrow(searcher.search, schema)))
    return reduce(DataFrame.unionByName, match_dfs)


def _split_passages(
    batches: Iterator[pa.RecordBatch], rule: ContaminationRule
) -> Iterator[pa.RecordBatch]:
    """Split items into normalized passages, each with an edit ``budget`` and q-gram size ``q``."""
    for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
        code_points, offsets, _ = _normalize_texts(batch["text"])
        passages = []
        for item_idx, (start, end) in enumerate(pairwise(offsets.tolist())):
            for passage_idx, span in enumerate(rule.passages(end - start)):
                content = code_points[start:end][span].tobytes().decode("utf-32-le")
                max_edits = int(len(content) * rule.max_edit_ratio + 1e-9)
                q = choose_qgram_size(len(content), max_edits, rule.q)
                passages.append((item_idx, passage_idx, content, max_edits, q))
        if passages:
            item_indices, *columns = map(pa.array, zip(*passages))
            column_names = ["item_id", "passage", "content", "budget", "q"]
            yield pa.record_batch(
                [batch["item_id"].take(item_indices), *columns], column_names
            )


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase texts and collapse runs of ASCII whitespace.

    Return the concatenated code points, each text's offset into them, and each code point's
    position before normalization.
    """
    code_points = _to_code_points(
        get_byte_view(pc.utf8_lower(texts)).tobytes().decode()
    )
    code_points = np.where(code_points - 9 <= 4, np.uint32(32), code_points)
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    keep_mask = np.ones(len(code_points) + 1, bool)
    keep_mask[1:-1] = (code_points[1:] != 32) | (code_points[:-1] != 32)
    keep_mask[offsets] = True
    source_positions = np.flatnonzero(keep_mask)
    return (
        code_points[keep_mask[:-1]],
        np.searchsorted(source_positions, offsets),
        source_positions,
    )


class _PassageSearcher:
    """Searches documents for a set of passages, using one index per q-gram size."""

    def __init__(self, passages: pa.Table):
        self._indexes = []
        for q in pc.unique(passages["q"]).to_pylist():
            (batch,) = (
                passages.filter(pc.equal(passages["q"], q))
                .combine_chunks()
                .to_batches()
            )
            patterns = list(map(_to_code_points, batch["content"].to_pylist()))
            index = QGramIndex(patterns, batch["budget"].to_pylist(), q)
            self._indexes.append((index, batch.select(["item_id", "passage"])))

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            code_points, offsets, source_positions = _normalize_texts(batch["text"])
            for index, passage_keys in self._indexes:
                doc_idx, passage_idx, edits, starts, ends = index.search(
                    code_points, offsets
                ).T
                starts, ends = (
                    source_positions[[starts, ends]]
                    - source_positions[offsets[doc_idx]]
                )
                keys = (
                    batch.select(DOC_KEY).take(doc_idx).columns
                    + passage_keys.take(passage_idx).columns
                )
                yield pa.record_batch(
                    [*keys, edits, starts, ends], DOC_KEY + _MATCH_COLUMNS
                )
