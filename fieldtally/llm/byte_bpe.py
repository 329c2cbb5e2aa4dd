"""Byte-level byte-pair encoding (BPE) and decoding, with merges ordered by a segment tree.

Each piece has one leaf per byte position. A leaf packs the rank of merging the token at that
position with the next token, plus the position as a tie-breaker, so the minimum at the root is
the leftmost pair with the lowest rank. A merge updates three leaves and their ancestors, so a
piece of n bytes takes O(n log n) time in the worst case.
"""

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldtally.llm.arrays import (
    byte_lengths,
    get_byte_view,
    join_bytes,
    lengths_to_offsets,
)
from fieldtally.llm.frames import text_udf, sanitize_utf8
from fieldtally.llm.vocabulary import PACKED_ID_DTYPE, PieceCache, id_lists, read_ranks

# Pre-tokenisation pattern: matches contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BATCH_BYTES = 2 << 20
# Target number of leaves per vectorised batch of equal-sized trees.
_VECTORIZED_BATCH_LEAVES = 1 << 16
# Below this many pieces, merging them one at a time is faster than vectorising.
_MIN_VECTORIZED_PIECES = 16


def encode(
    text: Column | str, rank_file: Path | str, pattern: str = SPLIT_PATTERN
) -> Column:
    """Encode text as packed token ids using the ranks in a ``.tiktoken`` file.

    Each match of ``pattern``, which must have no capturing group, is encoded separately. There are
    no special tokens. Null or empty text yields no ids. Rows are encoded independently, without a
    shuffle, so duplicate rows and other columns do not affect the result.
    """
    encode_udf = text_udf(
        _build_encoder(read_ranks(rank_file), pattern), "binary", _BATCH_BYTES
    )
    return encode_udf(sanitize_utf8(text))


def decode(ids: Column | str, rank_file: Path | str) -> Column:
    """Decode packed token ids to bytes. Null yields empty bytes; an unknown id yields U+FFFD."""
    decode_udf = text_udf(_build_decoder(read_ranks(rank_file)), "binary", _BATCH_BYTES)
    return decode_udf(F.coalesce(ids, F.lit(b"")))


def encode_and_decode(
    text: Column | str,
    rank_file: Path | str,
    pattern: str = SPLIT_PATTERN,
    packed: bool = True,
) -> Column:
    """Return a struct of token ``ids`` (binary if ``packed``, else an array) and ``decoded`` bytes.

    Equivalent to ``encode`` then ``decode``, but uses one Python process per task instead of two.
    """
    ranks = read_ranks(rank_file)
    encoder = _build_encoder(ranks, pattern)
    decoder = _build_decoder(ranks)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        fields = [ids if packed else id_lists(ids), decoder(ids)]
        return pa.StructArray.from_arrays(fields, ["ids", "decoded"])

    return_type = (
        f"struct<ids: {'binary' if packed else 'array<int>'}, decoded: binary>"
    )
    return text_udf(round_trip, return_type, _BATCH_BYTES)(sanitize_utf8(text))


def _build_encoder(
    ranks: dict[bytes, int], pattern: str
) -> Callable[[pa.Array], pa.Array]:
    pretokenize = regex.compile(pattern).findall
    cache = PieceCache(PairMerger(ranks).encode)

    def encode_texts(texts: pa.Array) -> pa.Array:
        return cache.encode(
            pa.array(map(pretokenize, texts.to_pylist()), pa.list_(pa.string()))
        )

    return encode_texts


def _build_decoder(ranks: dict[bytes, int]) -> Callable[[pa.Array], pa.Array]:
    vocab = {rank: token for token, rank in ranks.items()}
    unknown_id = max(vocab) + 1
    tokens = pa.array(
        [vocab.get(rank, "\ufffd".encode()) for rank in range(unknown_id + 1)]
    )

    def decode_ids(packed: pa.Array) -> pa.Array:
        clipped_ids = np.minimum(
            get_byte_view(packed).view(PACKED_ID_DTYPE), unknown_id
        )
        return join_bytes(tokens.take(clipped_ids), byte_lengths(packed) // 4)

    return decode_ids


class PairMerger:
    """Applies a vocabulary's BPE merges to pre-tokenised pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        # Sentinel for both the id of an empty position and the rank of an unmergeable pair.
        self._none = max(ranks.values()) + 1
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merge_ranks = {
            self._pair(ranks[token[:split]], ranks[token[split:]]): rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merge_ranks), dtype=np.int64)
        self._pair_ranks = np.array([*merge_ranks.values(), self._none])

    def encode(self, pieces: list[str]) -> list[bytes]:
        """Return each piece's packed ids. A piece already in the vocabulary maps to a single id."""
        byte_pieces = [piece.encode() for piece in pieces]
        packed: dict[bytes, bytes] = {}
        pieces_by_tree_size: dict[int, list[bytes]] = {}
        for piece in byte_pieces:
            if piece in self._ranks:
                packed[piece] = self._ranks[piece].to_bytes(4, "little")
            else:
                pieces_by_tree_size.setdefault(1 << len(piece).bit_length(), []).append(
                    piece
                )
        for num_leaves, bucket in pieces_by_tree_size.items():
            batch_size = max(
                _MIN_VECTORIZED_PIECES, _VECTORIZED_BATCH_LEAVES // num_leaves
            )
            for batch in (
                bucket[i : i + batch_size] for i in range(0, len(bucket), batch_size)
            ):
                if len(batch) < _MIN_VECTORIZED_PIECES:
                    packed.update(
                        (piece, self._merge_one(piece, num_leaves)) for piece in batch
                    )
                else:
                    packed.update(zip(batch, self._merge_many(batch, num_leaves)))
        return [packed[piece] for piece in byte_pieces]

    def _pair(self, left, right):
        return left * (self._none + 1) + right

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[self._pairs.get_indexer(self._pair(left, right))]

    def _merge_one(self, piece: bytes, size: int) -> bytes:
        """Apply merges to one piece using a segment tree with ``size`` leaves."""
        ranks = self._ranks
        no_merge = self._none * size
        length = len(piece)
        next_pos = list(range(1, length + 2))
        prev_pos = list(range(-1, length))
        tree = [no_merge] * (2 * size)

        def compute_leaf(pos: int) -> int:
            if next_pos[pos] >= length:
                return no_merge
            return (
                ranks.get(piece[pos : next_pos[next_pos[pos]]], self._none) * size + pos
            )

        def update_tree(pos: int, value: int) -> None:
            node = size + pos
            while node and tree[node] != value:
                tree[node] = value
                value = min(value, tree[node ^ 1])
                node >>= 1

        for pos in range(length):
            update_tree(pos, compute_leaf(pos))
        while tree[1] < no_merge:
            pos = tree[1] % size
            removed = next_pos[pos]
            next_pos[pos] = next_pos[removed]
            prev_pos[next_pos[pos]] = pos
            update_tree(removed, no_merge)
            update_tree(pos, compute_leaf(pos))
            if pos:
                update_tree(prev_pos[pos], compute_leaf(prev_pos[pos]))

        ids, pos = [], 0
        while pos < length:
            ids.append(ranks[piece[pos : next_pos[pos]]])
            pos = next_pos[pos]
        return np.array(ids, PACKED_ID_DTYPE).tobytes()

    def _merge_many(self, pieces: list[bytes], size: int) -> list[bytes]:
        """Apply vectorised merges to pieces under ``size`` bytes, one merge per tree per step.

        Tokens form a circular linked list. A piece's last position is always empty, so it acts as
        a sentinel for both ends.
        """
        positions = np.arange(size)
        has_byte = positions < np.array([len(piece) for piece in pieces])[:, None]
        ids = np.full(has_byte.size, self._none)
        ids[has_byte.ravel()] = self._byte_ids[
            np.frombuffer(b"".join(pieces), np.uint8)
        ]
        next_pos = np.tile(np.roll(positions, -1), len(pieces))
        prev_pos = np.tile(np.roll(positions, 1), len(pieces))

        levels = [
            self._rank_of(ids, np.roll(ids, -1)).reshape(-1, size) * size + positions
        ]
        while levels[0].shape[1] > 1:
            levels.insert(0, np.minimum(levels[0][:, ::2], levels[0][:, 1::2]))
        trees = np.hstack([levels[0], *levels]).ravel()

        # Offset of each unfinished piece in ``ids``; its tree starts at twice that offset.
        base = np.arange(len(pieces)) * size
        while len(base := base[trees[2 * base + 1] < self._none * size]):
            rank, pos = np.divmod(trees[2 * base + 1], size)
            left = prev_pos[base + pos]
            removed = next_pos[base + pos]
            right = next_pos[base + removed]
            ids[base + pos], ids[base + removed] = rank, self._none
            next_pos[base + pos], prev_pos[base + right] = right, pos

            tree_base = 2 * base
            nodes = size + np.stack((left, pos, removed))
            trees[tree_base + nodes[0]] = (
                self._rank_of(ids[base + left], rank) * size + left
            )
            trees[tree_base + nodes[1]] = (
                self._rank_of(rank, ids[base + right]) * size + pos
            )
            trees[tree_base + nodes[2]] = self._none * size
            for _ in levels[1:]:
                children = tree_base + nodes
                nodes >>= 1
                trees[tree_base + nodes] = np.minimum(
                    trees[children], trees[children ^ 1]
                )

        has_token = ids != self._none
        packed = ids[has_token].astype(PACKED_ID_DTYPE).tobytes()
        offsets = (
            4 * lengths_to_offsets(has_token.reshape(-1, size).sum(axis=1))
        ).tolist()
        return [packed[start:end] for start, end in zip(offsets, offsets[1:])]
