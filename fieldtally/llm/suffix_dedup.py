"""Byte-level removal of all long repeated substrings, using a run-length index per shard."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldtally.llm.arrays import byte_lengths, get_byte_view
from fieldtally.llm.repeats import RepeatSearch, remove_repeats
from fieldtally.llm.run_length_index import RunLengthIndex
from fieldtally.llm.suffix_array import build_shard_text


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = 1 << 19, crowd: int = 256
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes`` substring that occurs more than once.

    All occurrences are removed, including overlapping ones and those within one document.
    Substrings are matched against the original input and never cross document boundaries. Returns
    one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans``
    (``start``, exclusive ``end``) and the ``kept`` bytes. ``kept`` is binary because a span may end
    inside a UTF-8 character.

    A null text is treated as empty. Every row is a separate document, even with a null or duplicate
    id, so duplicate rows count as repeats of each other. ``shard_bytes`` and ``crowd`` (the maximum
    occurrences of an anchor sent to one shard) affect performance only.
    """
    search = RepeatSearch(
        window=min_bytes,
        anchor=(min_bytes + 1) // 2,
        rows_are_copies=True,
        split=bytes,
        join=bytes,
        codes=partial(np.frombuffer, dtype=np.uint8),
        mark=_mark_long_matches,
        shard_symbols=shard_bytes,
        crowd=crowd,
    )
    return remove_repeats(docs, search, gap=b"").withColumnRenamed(
        "n_symbols", "n_bytes"
    )


def _mark_long_matches(pieces: pa.Array, min_bytes: int) -> np.ndarray:
    index = RunLengthIndex(
        build_shard_text(get_byte_view(pieces), byte_lengths(pieces))
    )
    return index.matching_statistics() >= min_bytes
