"""Utilities for public tokenizer vocabulary files and packed token ids.

Token ids are passed between Spark and Python as one binary value per document, holding
little-endian unsigned 32-bit integers. This avoids per-element conversion on both sides.
"""

import base64
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldtally.llm.arrays import (
    build_list_array,
    byte_lengths,
    get_byte_view,
    join_bytes,
    list_lengths,
)
from fieldtally.llm.frames import text_udf

PACKED_ID_DTYPE = "<u4"

# Maximum number of pieces materialized as Python objects at a time.
_NEW_PIECES = 1 << 15


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path to ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read the token ranks from a ``.tiktoken`` file. All 256 byte values must be tokens."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(f"{path} is not a byte-level vocabulary")
    return ranks


def count_ids(ids: Column | str = "ids") -> Column:
    return (F.octet_length(ids) / 4).cast("long")


def unpack_ids(ids: Column | str = "ids") -> Column:
    """Unpack token ids into an integer array. Null input gives an empty array."""
    return text_udf(id_lists, "array<int>", batch_bytes=16 << 20)(
        F.coalesce(ids, F.lit(b""))
    )


def id_lists(packed: pa.Array) -> pa.ListArray:
    return build_list_array(
        get_byte_view(packed).view("<i4"), byte_lengths(packed) // 4
    )


class PieceCache:
    """Encodes pre-tokenized documents, caching the token ids of each distinct piece.

    The per-task cache stops growing once its ids take up ``capacity`` bytes, by which point it
    holds the frequent pieces. The ``encode`` callback maps a list of pieces to their packed ids.
    """

    def __init__(
        self, encode: Callable[[list[str]], list[bytes]], capacity: int = 24 << 20
    ):
        self._encode, self._capacity = encode, capacity
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode(self, documents: pa.ListArray) -> pa.Array:
        pieces = documents.flatten().dictionary_encode()
        distinct = pieces.dictionary.cast(pa.string())
        # Look up the cached pieces in the batch, not the reverse, to build the smaller hash table.
        batch_indices = pc.index_in(self._pieces, distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )

        misses = distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(batch_indices) + np.arange(len(misses))
        chunks = (
            misses[i : i + _NEW_PIECES] for i in range(0, len(misses), _NEW_PIECES)
        )
        encoded = (
            self._encode(chunk.to_numpy(zero_copy_only=False).tolist())
            for chunk in chunks
        )
        ids = pa.concat_arrays(
            [self._ids, *(pa.array(chunk, pa.binary()) for chunk in encoded)]
        )
        if ids.nbytes <= self._capacity:
            self._pieces, self._ids = pa.concat_arrays([self._pieces, misses]), ids
        return join_bytes(
            ids.take(cache_indices).take(pieces.indices), list_lengths(documents)
        )
