"""Subword segmentation lattices, with a log-space forward-backward pass vectorized over words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from cotista.llm.arrays import lengths_to_offsets, parent_indices
from cotista.llm.words import encode_with_boundaries


class Trie:
    """Byte-level transition table of vocabulary pieces. State 0 is both root and dead state."""

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        prefix_to_state = {prefix: state for state, prefix in enumerate(prefixes)}
        self.steps = np.zeros((len(prefixes), 256), np.min_scalar_type(len(prefixes)))
        parents = [prefix_to_state[prefix[:-1]] for prefix in prefixes[1:]]
        self.steps[parents, [prefix[-1] for prefix in prefixes[1:]]] = np.arange(
            1, len(prefixes)
        )
        self.piece_at = np.full(len(prefixes), -1, np.int32)
        self.piece_at[[prefix_to_state[piece] for piece in pieces]] = np.arange(
            len(pieces)
        )

    def matches(
        self, data: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the start offsets, end offsets and piece ids of all matches.

        ``data`` must end with a sentinel byte that doesn't occur in any piece.
        """
        starts = np.arange(len(data))
        states = np.zeros(len(data), self.steps.dtype)
        length = 0
        while not length or len(starts):
            states = self.steps[states, data[starts + length]]
            active = np.flatnonzero(states)
            starts = starts[active]
            states = states[active]
            length = length + 1
            piece_ids = self.piece_at[states]
            matched = np.flatnonzero(piece_ids >= 0)
            yield starts[matched], starts[matched] + length, piece_ids[matched]


class Lattice:
    """A graph with a node per byte offset of each space-prefixed word and an arc per piece match."""

    def __init__(self, trie: Trie, log_probabilities: np.ndarray, words: pa.Array):
        data, lengths = encode_with_boundaries(words, " ", "\n")
        offsets = lengths_to_offsets(lengths)
        self._word_at = parent_indices(lengths)
        self._firsts = offsets[:-1]
        self._lasts = offsets[1:] - 1
        self._starts, self._ends, self._pieces = map(
            np.concatenate, zip(*trie.matches(data))
        )
        self._scores = log_probabilities[self._pieces]
        self._piece_count = len(log_probabilities)

    def log_marginals(self) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all its segmentations."""
        return self._sweep(self._firsts, self._starts, self._ends)[self._lasts]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by word count."""
        forward = self._sweep(self._firsts, self._starts, self._ends)
        backward = self._sweep(self._lasts, self._ends, self._starts)
        log_scale = (np.log(word_counts) - forward[self._lasts])[
            self._word_at[self._starts]
        ]
        arc_counts = np.exp(
            forward[self._starts] + self._scores + backward[self._ends] + log_scale
        )
        return np.bincount(self._pieces, arc_counts, self._piece_count)

    def _sweep(
        self, origins: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return, for each node, the log of the total weight of all paths from its word's origin.

        Arcs are processed in order of their source's distance from the origin. Arcs at the same
        distance have distinct targets, so each distance is one vectorized update over all words.
        """
        distances = np.abs(sources - origins[self._word_at[sources]])
        sort_keys = distances.astype(np.min_scalar_type(distances.max(initial=0)))
        order = np.argsort(sort_keys, kind="stable")
        sources = sources[order]
        targets = targets[order]
        scores = self._scores[order]
        log_totals = np.full(len(self._word_at), -np.inf)
        log_totals[origins] = 0
        offsets = lengths_to_offsets(np.bincount(distances)).tolist()
        for arcs in map(slice, offsets, offsets[1:]):
            arc_targets = targets[arcs]
            log_totals[arc_targets] = np.logaddexp(
                log_totals[arc_targets], log_totals[sources[arcs]] + scores[arcs]
            )
        return log_totals
