"""Word-level substring deduplication that keeps first occurrences, using an FM-index per shard."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from fieldtally.llm.arrays import list_lengths
from fieldtally.llm.fm_index import FMIndex
from fieldtally.llm.repeats import RepeatSearch, remove_repeats
from fieldtally.llm.suffix_array import build_shard_text


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 20, shard_words: int = 1 << 18, crowd: int = 256
) -> DataFrame:
    """Remove every word covered by a ``min_words`` window that also starts earlier in the corpus.

    The corpus is ordered by ``doc_id`` and then by position, so the first occurrence is kept. Words
    are split on ASCII whitespace and compared without normalization, and windows are matched
    against the original input. Returns one row per document: ``doc_id``, ``n_words``,
    ``n_removed``, the maximal removed ``spans`` (``start`` and exclusive ``end``, as word offsets)
    and ``text``, the remaining words joined by spaces.

    A null text has no words. Null ids sort last, and different texts with the same id are ordered
    by hash. Identical rows are not deduplicated against each other: each gets the result it would
    get alone. ``shard_words`` and ``crowd`` (the maximum occurrences of an anchor sent to one
    shard) affect performance only.
    """
    search = RepeatSearch(
        window=min_words,
        anchor=max(1, min_words * 2 // 5),
        rows_are_copies=False,
        split=bytes.split,
        join=b" ".join,
        codes=_hash_words,
        mark=_mark_duplicate_windows,
        shard_symbols=shard_words,
        crowd=crowd,
    )
    return remove_repeats(docs, search, gap=b" ").selectExpr(
        "doc_id",
        "n_symbols AS n_words",
        "n_removed",
        "spans",
        "CAST(kept AS string) AS text",
    )


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _mark_duplicate_windows(pieces: pa.Array, min_words: int) -> np.ndarray:
    """Return a mask of the positions where a duplicate window starts.

    ``pieces`` is in corpus order, so the first window at each index row is the original and is left
    unmarked.
    """
    words = pc.split_pattern(pieces, " ")
    text = build_shard_text(
        words.flatten().dictionary_encode().indices.to_numpy(), list_lengths(words)
    )
    match_lengths, index_rows = FMIndex(text, min_words).matching_statistics(
        text, occurrences=2
    )
    is_duplicate = match_lengths == min_words
    starts = np.flatnonzero(is_duplicate)
    is_duplicate[starts[np.unique(index_rows[starts], return_index=True)[1]]] = False
    return is_duplicate
