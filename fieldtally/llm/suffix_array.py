"""Suffix array construction for one text shard, used to build the compressed indexes.

A shard is a sequence of segments, each followed by ``SEPARATOR``, and is terminated by ``END``.
Symbols within the segments are numbered from ``FIRST_SYMBOL``.
"""

import numpy as np

from fieldtally.llm.arrays import mark_run_starts

END, SEPARATOR, FIRST_SYMBOL = 0, 1, 2


def build_shard_text(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build a shard from zero-based ``symbols``, split into segments of the given ``lengths``."""
    shifted = symbols.astype(np.int64) + FIRST_SYMBOL
    return np.append(np.insert(shifted, np.cumsum(lengths), SEPARATOR), END)


class SuffixSorter:
    """Sorts and compares a shard's suffixes, packing as many symbols as fit in a machine word."""

    def __init__(self, text: np.ndarray):
        self._bits = max(1, int(text.max()).bit_length())
        self._span = 63 // self._bits
        padded = np.pad(text, (0, self._span))
        self._heads = np.zeros(len(text), np.int64)
        for offset in range(self._span):
            self._heads <<= self._bits
            self._heads |= padded[offset : offset + len(text)]

    def sorted(self, depth: float = np.inf) -> np.ndarray:
        """Return the suffix start positions, sorted by at least the first ``depth`` symbols.

        Uses prefix doubling, re-sorting only tied suffixes (Larsson and Sadakane, 2007).
        """
        size = len(self._heads)
        keys = self._heads
        prefix_length = self._span
        suffix_array = np.empty(size, np.int64)
        ranks = np.empty(size, np.int32)
        rows, starts = np.arange(size), np.argsort(keys)
        keys = keys[starts]
        while True:
            is_run_start = mark_run_starts(keys)
            group_ranks = np.maximum.accumulate(rows * is_run_start)
            suffix_array[rows], ranks[starts] = starts, group_ranks
            tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
            if prefix_length >= depth or not len(tied):
                return suffix_array
            rows, starts = rows[tied], starts[tied]
            keys = group_ranks[tied] * size + ranks[starts + prefix_length]
            sort_order = np.argsort(keys, kind="stable")
            keys = keys[sort_order]
            starts = starts[sort_order]
            prefix_length = 2 * prefix_length

    def common_prefixes(
        self, left: np.ndarray, right: np.ndarray, limit: int
    ) -> np.ndarray:
        """Return longest common prefix lengths for pairs of distinct suffixes, up to ``limit``."""
        lengths = np.full(len(left), limit)
        pending = np.arange(len(left))
        place_values = 1 << self._bits * np.arange(self._span)
        for offset in range(0, limit, self._span):
            diff_bits = (
                self._heads[left[pending] + offset]
                ^ self._heads[right[pending] + offset]
            )
            has_mismatch = diff_bits != 0
            n_unmatched = np.searchsorted(
                place_values, diff_bits[has_mismatch], "right"
            )
            lengths[pending[has_mismatch]] = np.minimum(
                limit, offset + self._span - n_unmatched
            )
            if not len(pending := pending[~has_mismatch]):
                break
        return lengths
