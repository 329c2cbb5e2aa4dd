"""Build subword segmentation lattices for a fixed vocabulary and marginalize over them."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from fieldtally.llm.arrays import (
    BitVector,
    byte_lengths,
    get_byte_view,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
)


class PieceTrie:
    """Bitmap trie of reversed subword pieces, with one bit per possible child of each node."""

    def __init__(self, pieces: Sequence[bytes]):
        piece_ids = {piece[::-1]: piece_id for piece_id, piece in enumerate(pieces)}
        prefixes = {
            piece[:length] for piece in piece_ids for length in range(len(piece) + 1)
        }
        paths = sorted(prefixes, key=lambda path: (len(path), path))
        node_ids = {path: node_id for node_id, path in enumerate(paths)}
        children = np.zeros(256 * len(paths), bool)
        children[[256 * node_ids[path[:-1]] + path[-1] for path in paths[1:]]] = True
        self.size = len(pieces)
        self.longest = len(paths[-1])
        self._children = BitVector(children)
        self._pieces = np.array([piece_ids.get(path, -1) for path in paths])

    def matches(
        self, data: np.ndarray, ends: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Find the pieces that end at ``ends`` and are no longer than ``max_lengths``.

        Yields (length, indices into ``ends``, piece IDs) for each piece length.
        """
        active = np.arange(len(ends))
        nodes = np.zeros(len(ends), np.int64)
        length = 0
        while len(active):
            length += 1
            transitions = 256 * nodes + data[ends[active] - length]
            valid = np.flatnonzero(
                self._children[transitions] & (max_lengths[active] >= length)
            )
            active = active[valid]
            nodes = self._children.rank(transitions[valid]) + 1
            piece_ids = self._pieces[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            yield length, active[matched], piece_ids[matched]


class SegmentationLattice:
    """Lattice over a batch of non-empty words: one state per byte boundary, one edge per piece.

    States are ordered by byte offset within their word, and edges by target state. Each step of
    the forward algorithm therefore processes all words in one contiguous slice of each array.
    The vocabulary must contain every single byte as a piece.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        lengths = byte_lengths(words)
        longest_first = np.argsort(-lengths)
        states_per_depth = np.cumsum(np.bincount(lengths)[::-1])[::-1]
        self._steps = lengths_to_offsets(states_per_depth)
        self._finals = self._steps[lengths] + np.argsort(longest_first)

        depths = np.repeat(np.arange(len(states_per_depth)), states_per_depth)
        word_ranks = concat_ranges(np.zeros_like(states_per_depth), states_per_depth)
        ends = lengths_to_offsets(lengths)[longest_first][word_ranks] + depths
        edges = [
            (self._steps[depths[states] - length] + word_ranks[states], states, pieces)
            for length, states, pieces in trie.matches(
                get_byte_view(words), ends, depths
            )
        ]
        sources, targets, pieces = map(np.concatenate, zip(*edges))
        order = np.argsort(targets, kind="stable")
        self._sources = sources[order]
        self._targets = targets[order]
        self._pieces = pieces[order]
        self._first_edges = lengths_to_offsets(np.bincount(targets))

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's marginal log-likelihood under each model (row of ``log_probs``)."""
        return self.forward(log_probs)[:, self._finals]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations under a single model."""
        log_alpha = self.forward(log_probs[None])[0]
        edge_counts = np.exp(
            log_alpha[self._sources]
            + log_probs[self._pieces]
            - log_alpha[self._targets]
        )
        state_counts = np.zeros(len(log_alpha))
        state_counts[self._finals] = word_counts
        bounds = self._first_edges[self._steps[1:]].tolist()
        for edges in reversed(list(map(slice, bounds, bounds[1:]))):
            edge_counts[edges] *= state_counts[self._targets[edges]]
            np.add.at(state_counts, self._sources[edges], edge_counts[edges])
        return np.bincount(self._pieces, edge_counts, len(log_probs))

    def forward(
        self, log_probs: np.ndarray, prefix_log_alpha: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the forward log-probability of each state, summed over all paths to it.

        For a single word, ``prefix_log_alpha`` may supply precomputed values for the first states.
        """
        log_alpha = np.zeros((len(log_probs), self._steps[-1]))
        offsets = self._steps.tolist()
        if prefix_log_alpha is not None:
            log_alpha[:, : prefix_log_alpha.shape[1]], offsets = (
                prefix_log_alpha,
                offsets[prefix_log_alpha.shape[1] - 1 :],
            )
        for prev_start, start, stop in zip(offsets, offsets[1:], offsets[2:]):
            edges = slice(self._first_edges[start], self._first_edges[stop])
            # Rescale by the previous byte's state to avoid underflow and overflow in log-sum-exp.
            scale = log_alpha[:, prev_start : prev_start + stop - start]
            terms = log_alpha.take(self._sources[edges], axis=1)
            terms += log_probs.take(self._pieces[edges], axis=1)
            terms -= scale.take(self._targets[edges] - start, axis=1)
            edge_starts = self._first_edges[start:stop] - edges.start
            log_alpha[:, start:stop] = scale + np.log(
                np.add.reduceat(np.exp(terms), edge_starts, axis=1)
            )
        return log_alpha


def compute_word_log_likelihoods(
    words: pa.Array, trie: PieceTrie, log_probs: np.ndarray, lattice_bytes: int
) -> np.ndarray:
    """Compute ``SegmentationLattice.log_likelihoods`` in chunks of about ``lattice_bytes``.

    Words longer than ``lattice_bytes`` are split across chunks.
    """
    lengths = byte_lengths(words)
    results = np.zeros((len(log_probs), len(words)))
    for batch in slice_by_size(lengths, lattice_bytes):
        if lengths[batch.start] <= lattice_bytes:
            results[:, batch] = SegmentationLattice(words[batch], trie).log_likelihoods(
                log_probs
            )
            continue
        word = get_byte_view(words[batch])
        prefix_log_alpha = np.zeros((len(log_probs), 1))
        for start in range(0, len(word), lattice_bytes):
            chunk = word[
                start + 1 - prefix_log_alpha.shape[1] : start + lattice_bytes
            ].tobytes()
            prefix_log_alpha = SegmentationLattice(pa.array([chunk]), trie).forward(
                log_probs, prefix_log_alpha
            )[:, -trie.longest :]
        results[:, batch] = prefix_log_alpha[:, -1:]
    return results
