"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(mark_run_starts(*columns))
    return starts, np.append(starts[1:], len(columns[0])) - starts


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices with a total size of at most ``max_size``; an oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy().astype(np.int64)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def build_list_array(values, lengths) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def get_byte_view(texts: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of all texts."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]


def join_bytes(parts: pa.Array, counts: np.ndarray) -> pa.Array:
    """Concatenate consecutive binary parts in groups whose sizes are given by ``counts``."""
    return pc.binary_join(build_list_array(parts, counts), pa.scalar(b"", parts.type))


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, dropping empty strings."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    non_empty = byte_lengths(words) > 0
    counts = np.diff(
        lengths_to_offsets(non_empty)[lengths_to_offsets(list_lengths(parts))]
    )
    return build_list_array(
        words if non_empty.all() else words.filter(non_empty), counts
    )


class BitVector:
    """Packed bit vector with O(1) rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        shifts = (positions & 63).view(np.uint64)
        return (self._words[positions >> 6] >> shifts & 1).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        masks = (1 << (positions & 63).view(np.uint64)) - 1
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & masks
        )
