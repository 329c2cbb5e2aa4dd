"""Run-length encoded Burrows-Wheeler transform (BWT) of one shard, sampled at run boundaries.

The design follows the r-index (Gagie, Navarro and Prezza, 2020), with streaming matching
statistics as in Boucher et al. (2021). Apart from one bit per row, the index size is proportional
to the number of runs, which is small for repetitive text.
"""

import numpy as np

from fieldtally.llm.arrays import (
    BitVector,
    lengths_to_offsets,
    mark_run_starts,
    find_runs,
)
from fieldtally.llm.suffix_array import SEPARATOR, SuffixSorter


class RunLengthIndex:
    """Run-length BWT index that stores neither the shard's text nor its suffix array."""

    def __init__(self, text: np.ndarray):
        sorter = SuffixSorter(text)
        suffix_array = sorter.sorted()
        bwt = text[suffix_array - 1]
        starts, lengths = find_runs(bwt)
        self.run_count = len(starts)
        self._size = len(text)
        self._heads = BitVector(mark_run_starts(bwt))
        self._bounds = np.append(starts, len(text))

        # The LF mapping shifts each run as a contiguous block, ordering the runs by symbol.
        lf_order = np.argsort(bwt[starts].astype(np.uint16), kind="stable")
        self._shifts = np.empty_like(starts)
        self._shifts[lf_order] = lengths_to_offsets(lengths[lf_order])[:-1]
        self._shifts -= starts

        ends = np.flatnonzero(text == SEPARATOR)
        self._end_rows = 1 + np.arange(len(ends))
        self._ends = suffix_array[self._end_rows]
        self._lengths = (np.diff(ends, prepend=-1) - 1)[
            np.searchsorted(ends, self._ends)
        ]

        # After an LF step, a row at a run boundary is adjacent to a boundary row of another run.
        # The suffix array samples at the two boundaries give their longest common prefix (LCP).
        first_samples = (suffix_array[starts[lf_order]] - 1) % len(text)
        last_samples = (suffix_array[(starts + lengths - 1)[lf_order]] - 1) % len(text)
        lcp = sorter.common_prefixes(
            last_samples[:-1], first_samples[1:], self._lengths.max()
        )
        self._above, self._below = np.zeros((2, len(starts)), np.int32)
        self._above[lf_order[1:]] = self._below[lf_order[:-1]] = lcp

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each position.

        Matches do not cross piece boundaries. All pieces are scanned backwards in one vectorized
        pass. The longest match is always in the row above or below. Within a run, the adjacent row
        has the same symbol, so its LCP grows by one; at a run boundary, the sampled LCP is used.
        """
        match_lengths = np.zeros(self._size, np.int32)
        longest_first = np.argsort(-self._lengths)
        rows = self._end_rows[longest_first]
        ends = self._ends[longest_first]
        lengths = self._lengths[longest_first]
        lcp_above = lcp_below = np.zeros(len(rows), np.int32)
        active_counts = np.cumsum(np.bincount(lengths)[::-1])[::-1]
        for step, count in enumerate(active_counts[1:].tolist(), 1):
            rows = rows[:count]
            run = self._heads.rank(rows + 1) - 1
            lcp_above = np.where(
                rows == self._bounds[run], self._above[run], lcp_above[:count] + 1
            )
            lcp_below = np.where(
                rows + 1 == self._bounds[run + 1],
                self._below[run],
                lcp_below[:count] + 1,
            )
            match_lengths[ends[:count] - step] = np.minimum(
                step, np.maximum(lcp_above, lcp_below)
            )
            rows = rows + self._shifts[run]
        return match_lengths
