"""A compressed FM-index (Ferragina and Manzini, 2000) for one shard, over any alphabet."""

import numpy as np

from fieldtally.llm.arrays import BitVector, lengths_to_offsets
from fieldtally.llm.suffix_array import FIRST_SYMBOL, SuffixSorter

# Number of query symbols per lane. The search is vectorized across all lanes.
_LANE_SYMBOLS = 192


class WaveletTree:
    """A frequency-balanced wavelet tree: each node splits the total symbol frequency in half.

    Frequent symbols get short paths, so the size exceeds the sequence's entropy by at most two bits
    per symbol. The sequence must contain every symbol from 0 to its maximum, and at least two
    distinct symbols.
    """

    def __init__(self, symbols: np.ndarray):
        self.smaller = lengths_to_offsets(np.bincount(symbols))
        low = np.array([0])
        high = np.array([len(self.smaller) - 1])
        bits, splits, sizes, children = [], [], [], []
        while len(low):
            midpoint = (self.smaller[low] + self.smaller[high]) / 2
            split = np.searchsorted(self.smaller, midpoint)
            split -= midpoint - self.smaller[split - 1] < self.smaller[split] - midpoint
            splits.append(np.clip(split, low + 1, high - 1))
            sizes.append(self.smaller[high] - self.smaller[low])
            bits.append(symbols >= np.repeat(splits[-1], sizes[-1]))

            # The next level holds all left children followed by all right children, except leaves.
            symbols = np.concatenate((symbols[~bits[-1]], symbols[bits[-1]]))
            low = np.append(low, splits[-1])
            high = np.append(splits[-1], high)
            is_internal = high - low > 1
            node_ids = sum(map(len, splits)) + np.cumsum(is_internal) - 1
            children.append((node_ids * is_internal).reshape(2, -1).T.ravel())
            symbols = symbols[
                np.repeat(is_internal, self.smaller[high] - self.smaller[low])
            ]
            low, high = low[is_internal], high[is_internal]

        self._bits = BitVector(np.concatenate(bits))
        self._splits = np.concatenate(splits)
        self._children = np.concatenate(children)
        self._starts = lengths_to_offsets(np.concatenate(sizes))
        self._ones_before = self._bits.rank(self._starts)
        self.bit_count = int(self._starts[-1])

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        ranks = np.empty_like(positions)
        query_idx = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        while len(query_idx):
            go_right = symbols >= self._splits[nodes]
            num_ones = (
                self._bits.rank(self._starts[nodes] + positions)
                - self._ones_before[nodes]
            )
            ranks[query_idx] = positions = np.where(
                go_right, num_ones, positions - num_ones
            )
            nodes = self._children[2 * nodes + go_right]
            if not nodes.all():
                active_idx = np.flatnonzero(nodes)
                query_idx = query_idx[active_idx]
                nodes = nodes[active_idx]
                symbols = symbols[active_idx]
                positions = positions[active_idx]
        return ranks


class FMIndex:
    """Finds matches of up to ``max_depth`` symbols without storing the text or its suffix array."""

    def __init__(self, text: np.ndarray, max_depth: int):
        sorter = SuffixSorter(text)
        suffix_array = sorter.sorted(max_depth)
        self._size, self._depth = len(text), max_depth
        self._transform = WaveletTree(text[suffix_array - 1])

        # For each boundary between adjacent rows, store the longest common prefix (LCP) length and
        # the enclosing interval of rows that share that prefix.
        lcp = np.pad(
            sorter.common_prefixes(suffix_array[:-1], suffix_array[1:], max_depth), 1
        )
        self._shared = lcp.astype(np.min_scalar_type(max_depth))
        self._enclosing = np.tile(np.int32([[0], [len(text)]]), len(lcp))
        for length in range(1, max_depth):
            boundaries = np.flatnonzero(lcp == length)
            shorter_idx = np.flatnonzero(lcp < length)
            next_shorter = np.searchsorted(shorter_idx, boundaries)
            self._enclosing[:, boundaries] = (
                shorter_idx[next_shorter - 1],
                shorter_idx[next_shorter],
            )

    def matching_statistics(
        self, query: np.ndarray, occurrences: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and first row of the longest match starting at each ``query`` position.

        A match must occur in the index at least ``occurrences`` times; pass 2 if the query is
        itself indexed. Identical matches have the same first row. Backward search extends a match
        to the left, and shortens it on the right when extension fails (Ohlebusch, Gog and Kügel,
        2010).
        """
        lengths, first_rows = np.zeros((2, len(query)), np.int64)
        is_searchable = (query >= FIRST_SYMBOL) & (
            query < len(self._transform.smaller) - 1
        )
        query = query * is_searchable
        lane_starts = np.arange(0, len(query), _LANE_SYMBOLS)
        pos = np.minimum(lane_starts + _LANE_SYMBOLS + self._depth - 1, len(query)) - 1
        intervals = np.tile([[0], [self._size]], len(pos))
        match_lengths = np.zeros_like(pos)
        while len(pos):
            symbols = query[pos]
            ranks = self._transform.rank(
                np.tile(symbols, 2), intervals.ravel()
            ).reshape(2, -1)
            can_extend = is_searchable[pos] & (ranks[1] - ranks[0] >= occurrences)
            is_resolved = can_extend | (match_lengths == 0)
            intervals = np.where(
                can_extend, self._transform.smaller[symbols] + ranks, intervals
            )
            match_lengths += can_extend

            emit_idx = np.flatnonzero(is_resolved & (pos < lane_starts + _LANE_SYMBOLS))
            lengths[pos[emit_idx]], first_rows[pos[emit_idx]] = (
                match_lengths[emit_idx],
                intervals[0, emit_idx],
            )
            self._shorten(
                intervals,
                match_lengths,
                np.flatnonzero(~is_resolved | (match_lengths == self._depth)),
            )
            pos -= is_resolved
            if not (is_active := pos >= lane_starts).all():
                pos = pos[is_active]
                lane_starts = lane_starts[is_active]
                intervals = intervals[:, is_active]
                match_lengths = match_lengths[is_active]
        return lengths, first_rows

    def _shorten(
        self, intervals: np.ndarray, match_lengths: np.ndarray, lanes: np.ndarray
    ) -> None:
        """Shorten the matches in ``lanes`` in place.

        A match at maximum depth loses one symbol. Any other match is truncated until its occurrence
        count increases.
        """
        low, high = intervals[:, lanes]
        boundary = np.where(self._shared[low] >= self._shared[high], low, high)
        new_lengths = np.where(
            match_lengths[lanes] == self._depth, self._depth - 1, self._shared[boundary]
        )
        should_widen = self._shared[boundary] == new_lengths
        intervals[:, lanes[should_widen]] = self._enclosing[:, boundary[should_widen]]
        match_lengths[lanes] = new_lengths
