"""Approximate passage matching using a q-gram filter over diagonal bands and banded alignment.

A passage of m characters that matches with at most k edits shares at least m + 1 - q(k + 1) q-grams
with the text (Jokinen and Ukkonen, 1991), and these lie on k + 1 adjacent diagonals. Bands overlap
by more than that, so a single band contains them all (Rasmussen, Stoye and Myers, 2006). The filter
therefore has no false negatives, and the alignment removes all false positives.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from fieldtally.llm.arrays import lengths_to_offsets, concat_ranges, mark_run_starts

_MULTIPLIER = np.uint32(0x9E3779B1)
# Batch size limits for q-gram hits and aligned bands, to bound memory use.
_MAX_HITS, _MAX_BANDS = 1 << 20, 1 << 12


def choose_qgram_size(length: int, max_edits: int, max_q: int) -> int:
    """Return the largest q <= ``max_q`` that guarantees one shared q-gram per ten characters."""
    return max(1, min(max_q, (length + 1 - max(1, length // 10)) // (max_edits + 1)))


class QGramIndex:
    """Inverted q-gram index over passages, each a code point array with a maximum edit distance."""

    def __init__(
        self, passages: Sequence[np.ndarray], max_edits: Sequence[int], q: int
    ):
        self._q = q
        self._characters = np.concatenate(passages)
        self._lengths = np.array([len(passage) for passage in passages])
        self._starts = lengths_to_offsets(self._lengths)[:-1]
        self._budgets = np.array(max_edits)
        self._needed = self._lengths + 1 - q * (self._budgets + 1)
        # Each band spans two strides of diagonals, and a new band starts at every stride.
        self._stride = int(self._budgets.max()) + 1
        self._reach = int(self._lengths.max()) + self._stride

        qgram_counts = self._lengths - q + 1
        self._bits = min(22, int(32 * qgram_counts.sum()).bit_length())
        slots = self._slots(self._characters)[concat_ranges(self._starts, qgram_counts)]
        order = np.argsort(slots)
        self._passages = np.repeat(
            np.arange(len(qgram_counts), dtype=np.int32), qgram_counts
        )[order]
        self._positions = concat_ranges(
            np.zeros_like(qgram_counts), qgram_counts
        ).astype(np.int32)[order]
        slot_sizes = np.bincount(slots, minlength=1 << self._bits)
        self._used = slot_sizes > 0
        self._firsts = lengths_to_offsets(slot_sizes).astype(np.int32)

    def search(self, text: np.ndarray, doc_offsets: np.ndarray) -> np.ndarray:
        """Return the best match per document and passage as (doc, passage, edits, start, end) rows.

        ``text`` holds the concatenated documents, delimited by ``doc_offsets``. Ties in edit
        distance are broken by earliest start position.
        """
        slots = self._slots(text)
        positions = np.flatnonzero(self._used[slots])
        matches = [np.empty((0, 5), np.int64)]
        for bands in self._full_bands(positions, slots[positions], doc_offsets):
            for start in range(0, bands.shape[1], _MAX_BANDS):
                matches.append(
                    self._align(
                        text, doc_offsets, *bands[:, start : start + _MAX_BANDS]
                    )
                )
        return _select_best_matches(np.concatenate(matches))

    def _slots(self, text: np.ndarray) -> np.ndarray:
        """Hash each q-gram to a slot. Collisions can only overestimate a band's hit count."""
        num_qgrams = max(0, len(text) - self._q + 1)
        hashes = np.zeros(num_qgrams, np.uint32)
        for shift in range(self._q):
            hashes += text[shift : shift + num_qgrams]
            hashes *= _MULTIPLIER
        return hashes >> (32 - self._bits)

    def _full_bands(
        self, positions: np.ndarray, slots: np.ndarray, doc_offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the documents, passages and lowest diagonals of bands with enough q-gram hits."""
        posting_starts = self._firsts[slots]
        hit_counts = self._firsts[slots + 1] - posting_starts
        if (
            hit_counts.sum() > _MAX_HITS
            and positions[-1] - positions[0] > 4 * self._reach
        ):
            midpoint = (positions[0] + positions[-1]) // 2
            for mask in (positions < midpoint + self._reach, positions >= midpoint):
                yield from self._full_bands(positions[mask], slots[mask], doc_offsets)
            return

        # Pad between documents so that no band contains q-grams from two documents.
        padding = 2 * (self._reach + self._stride)
        padded_offsets = doc_offsets + padding * np.arange(1, len(doc_offsets) + 1)
        padded_positions = positions + padding * np.searchsorted(
            doc_offsets, positions, "right"
        )
        postings = concat_ranges(posting_starts, hit_counts)
        strides = (
            np.repeat(padded_positions, hit_counts) - self._positions[postings]
        ) // self._stride
        num_strides = padded_offsets[-1] // self._stride + 2
        band_keys, counts = np.unique(
            self._passages[postings] * num_strides + strides, return_counts=True
        )
        counts[:-1] += counts[1:] * (np.diff(band_keys) == 1)

        is_candidate = counts >= self._needed.min()
        passages, strides = np.divmod(band_keys[is_candidate], num_strides)
        diagonals = strides * self._stride
        docs = np.searchsorted(padded_offsets - padding // 2, diagonals, "right") - 1
        bands = np.stack((docs, passages, diagonals - padding * (docs + 1)))
        yield bands[:, counts[is_candidate] >= self._needed[passages]]

    def _align(
        self,
        text: np.ndarray,
        doc_offsets: np.ndarray,
        docs: np.ndarray,
        passages: np.ndarray,
        diagonals: np.ndarray,
    ) -> np.ndarray:
        """Verify candidates by banded semi-global alignment (free start and end in the text).

        Each band starts at a stride with q-gram hits, so an alignment may also use the stride
        below it. Each DP cell encodes ``edits * width + the alignment's starting diagonal``.
        """
        diagonals = diagonals - self._stride
        width = 3 * self._stride
        lengths = self._lengths[passages]
        doc_starts = doc_offsets[docs]
        doc_ends = doc_offsets[docs + 1]
        positions = diagonals[:, None] + np.arange(lengths.max() + width)
        in_bounds = (positions >= doc_starts[:, None]) & (positions < doc_ends[:, None])
        region = np.where(
            in_bounds, text.take(positions, mode="clip").view(np.int32), -1
        )

        insertion_costs = np.arange(width) * width
        cells = np.tile(np.arange(width), (len(docs), 1))
        last_rows = np.empty_like(cells)
        for row in range(lengths.max()):
            passage_chars = self._characters.take(
                self._starts[passages] + row, mode="clip"
            )
            costs = cells + width * (
                region[:, row : row + width] != passage_chars[:, None]
            )
            np.minimum(costs[:, :-1], cells[:, 1:] + width, out=costs[:, :-1])
            cells = (
                np.minimum.accumulate(costs - insertion_costs, axis=1) + insertion_costs
            )
            np.copyto(last_rows, cells, where=(lengths == row + 1)[:, None])

        edits, start_offsets = np.divmod(last_rows.min(axis=1), width)
        starts = np.clip(diagonals + start_offsets, doc_starts, doc_ends)
        ends = np.clip(
            diagonals + last_rows.argmin(axis=1) + lengths, doc_starts, doc_ends
        )
        matches = np.column_stack((docs, passages, edits, starts, ends))
        return _select_best_matches(matches[edits <= self._budgets[passages]])


def _select_best_matches(matches: np.ndarray) -> np.ndarray:
    matches = matches[np.lexsort(matches.T[::-1])]
    return matches[mark_run_starts(matches[:, 0], matches[:, 1])]
