"""Batched forward-backward algorithm for linear-chain CRFs.

The model follows Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001).
"""

from __future__ import annotations

import numpy as np

from cotista.llm.arrays import lengths_to_offsets, parent_indices


class ChainPosteriors:
    """Label posteriors for a batch of concatenated sequences.

    ``emissions`` has one row of label scores per item type, ``type_ids`` is the item type at each
    position, and ``transitions[a, b]`` scores label ``b`` following label ``a``. Items are packed
    in time-major order, longest sequence first, so each time step is one vectorized operation on
    contiguous rows.
    """

    def __init__(
        self,
        emissions: np.ndarray,
        type_ids: np.ndarray,
        lengths: np.ndarray,
        transitions: np.ndarray,
    ):
        seq_ids = parent_indices(lengths)
        time_steps = np.arange(len(type_ids)) - lengths_to_offsets(lengths)[seq_ids]
        length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        offsets = lengths_to_offsets(np.bincount(time_steps))
        self._rows = offsets[time_steps] + length_ranks[seq_ids]
        self._continues = time_steps > 0
        self._kinds = np.empty_like(type_ids)
        self._kinds[self._rows] = type_ids
        self._peaks = emissions.max(axis=1)
        self._moves = np.exp(transitions)
        self._weights = np.exp(emissions - self._peaks[:, None]).take(
            self._kinds, axis=0
        )
        self._forward, self._scales = self._forward_pass(offsets.tolist())
        self._weights /= self._scales
        self._backward = self._backward_pass(offsets.tolist())

    def posteriors(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        return (self._forward * self._backward).take(self._rows, axis=0)

    def log_partition(self) -> float:
        """Return the log partition function, summed over all sequences."""
        return float(np.log(self._scales).sum() + self._peaks[self._kinds].sum())

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        positions = np.flatnonzero(self._continues)
        prev_rows = self._rows[positions - 1]
        next_rows = self._rows[positions]
        weighted_backward = self._weights[next_rows] * self._backward[next_rows]
        return self._moves * (self._forward[prev_rows].T @ weighted_backward)

    def _forward_pass(self, offsets: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass, normalizing rows to sum to 1 so long sequences don't underflow."""
        forward = self._weights.copy()
        scales = np.empty((len(self._weights), 1))
        ones = np.ones((len(self._moves), 1))
        for prev_start, start, end in zip([None, *offsets], offsets, offsets[1:]):
            rows = forward[start:end]
            if prev_start is not None:
                rows *= forward[prev_start : prev_start + end - start].dot(self._moves)
            rows /= rows.dot(ones, out=scales[start:end])
        return forward, scales

    def _backward_pass(self, offsets: list[int]) -> np.ndarray:
        backward = np.ones_like(self._weights)
        transitions_t = self._moves.T.copy()
        for prev_start, start, end in reversed(
            list(zip(offsets, offsets[1:], offsets[2:]))
        ):
            weighted_backward = self._weights[start:end] * backward[start:end]
            weighted_backward.dot(
                transitions_t, out=backward[prev_start : prev_start + end - start]
            )
        return backward
