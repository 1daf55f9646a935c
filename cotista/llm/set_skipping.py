"""Exact set similarity join within one tile, with index-level and answer-level skipping.

Implements Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity
Join" (2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from cotista.llm.arrays import (
    lengths_to_offsets,
    flatten,
    parent_indices,
    concat_ranges,
)

# Computing a set's matches incrementally from a similar set (its leader) only pays off while their
# symmetric difference is at most this fraction of its tokens.
_MAX_FOLLOWER_DIFFERENCE = 1 / 3


def required_overlap(
    threshold: Fraction, size: int, other_sizes: np.ndarray
) -> np.ndarray:
    """Return the minimum overlap that sets of these sizes need to reach the Jaccard threshold."""
    num, den = threshold.as_integer_ratio()
    return -(-num * (size + other_sizes) // (num + den))


class BlockIndex:
    """Inverted index with posting lists split into blocks by set size and sorted by token position.

    Once an entry's position is too late in its set to reach the required overlap, the same holds
    for the rest of its block, which is skipped. Blocks that fail the size filter are skipped
    entirely.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        sets: np.ndarray,
        sizes: np.ndarray,
        positions: np.ndarray,
    ):
        order = np.lexsort((positions, sizes, tokens))
        self._stride = int(sizes.max()) + 1
        self._sets = sets[order]
        self._block_keys, self._block_starts, blocks = np.unique(
            (tokens * self._stride + sizes)[order],
            return_index=True,
            return_inverse=True,
        )
        self._entry_keys = blocks * self._stride + positions[order]

    def probe(
        self, tokens: np.ndarray, positions: np.ndarray, size: int, threshold: Fraction
    ) -> np.ndarray:
        """Return candidates, with duplicates, for a set of ``size`` with these prefix tokens."""
        num, den = threshold.as_integer_ratio()
        min_size = -(-num * size // den)
        max_sizes = np.minimum(
            (size - positions) * (num + den) // num - size, self._stride - 1
        )
        first = np.searchsorted(self._block_keys, tokens * self._stride + min_size)
        last = np.searchsorted(
            self._block_keys, tokens * self._stride + max_sizes, side="right"
        )
        blocks = concat_ranges(first, np.maximum(last - first, 0))
        sizes = self._block_keys[blocks] % self._stride
        starts = self._block_starts[blocks]
        max_pos = sizes - required_overlap(threshold, size, sizes)
        ends = np.searchsorted(
            self._entry_keys, blocks * self._stride + max_pos, side="right"
        )
        return self._sets[concat_ranges(starts, ends - starts)]


class Tile:
    """A group of sets from one cell, each stored as its size and shared tokens, rarest first."""

    def __init__(self, rows: pa.Table, cell: int, threshold: Fraction):
        self.threshold = threshold
        self.sizes = rows["size"].to_numpy()
        hashes, self.lengths = flatten(rows["tokens"])
        self._starts = lengths_to_offsets(self.lengths)
        order = np.argsort(hashes)
        is_first = np.r_[True, np.diff(hashes[order]) != 0]
        self._tokens = np.empty(len(order), np.int64)
        self._tokens[order] = np.cumsum(is_first) - 1
        self._holders = parent_indices(self.lengths)[order]
        self._holder_starts = np.flatnonzero(is_first)
        self._holder_counts = np.diff(self._holder_starts, append=len(order))
        self._marked = np.zeros(len(self._holder_starts), bool)

        anchors, prefix_lengths = flatten(rows["anchors"])
        self._prefix_starts = lengths_to_offsets(prefix_lengths)
        self._in_cell = anchors == cell
        sets = parent_indices(prefix_lengths)[self._in_cell]
        offsets = np.flatnonzero(self._in_cell) - self._prefix_starts[sets]
        tokens = self._tokens[self._starts[sets] + offsets]
        positions = self._position(sets, offsets)
        self._index = BlockIndex(tokens, sets, self.sizes[sets], positions)

    def answers(self, probe_mask: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set selected by ``probe_mask`` with the matches this cell reports for it."""
        pending = probe_mask.copy()
        for leader in np.flatnonzero(probe_mask):
            if not pending[leader]:
                continue
            pending[leader] = False
            candidates = self._candidates(leader)
            overlaps = self._overlaps(leader, candidates)
            yield leader, self._linked(leader, candidates, overlaps)

            difference = self.lengths[leader] + self.lengths[candidates] - 2 * overlaps
            is_close = difference <= _MAX_FOLLOWER_DIFFERENCE * self.lengths[candidates]
            followers = candidates[is_close & pending[candidates]]
            if len(followers):
                pending[followers] = False
                yield from self._derived_answers(leader, followers)

    def _derived_answers(self, leader: int, followers: np.ndarray) -> Iterator[tuple]:
        """Yield each follower's matches by adjusting the leader's overlaps for differing tokens."""
        base = self._tokens_of(leader)
        all_sets = np.arange(len(self.sizes))
        base_overlaps = self._holdings(base)
        for follower in followers:
            tokens = self._tokens_of(follower)
            added = tokens[~self._among(tokens, base)]
            removed = base[~self._among(base, tokens)]
            overlaps = base_overlaps + self._holdings(added) - self._holdings(removed)
            yield follower, self._linked(follower, all_sets, overlaps)

    def _candidates(self, set_idx: int) -> np.ndarray:
        offsets = np.flatnonzero(self._prefix_in_cell(set_idx))
        tokens = self._tokens_of(set_idx)[offsets]
        positions = self._position(set_idx, offsets)
        hits = self._index.probe(tokens, positions, self.sizes[set_idx], self.threshold)
        return np.flatnonzero(np.bincount(hits))

    def _overlaps(self, set_idx: int, candidates: np.ndarray) -> np.ndarray:
        lengths = self.lengths[candidates]
        candidate_tokens = self._tokens[
            concat_ranges(self._starts[candidates], lengths)
        ]
        is_common = self._among(candidate_tokens, self._tokens_of(set_idx))
        return np.add.reduceat(
            is_common, lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )

    def _linked(
        self, set_idx: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        """Return the candidates that reach the threshold, excluding the set itself.

        A pair can occur in several cells, so only the cell of its first common token reports it.
        """
        required = required_overlap(
            self.threshold, self.sizes[set_idx], self.sizes[candidates]
        )
        matches = candidates[(overlaps >= required) & (candidates != set_idx)]
        in_cell = self._prefix_in_cell(set_idx)
        if in_cell.all() or not len(matches):
            return matches
        prefix = self._tokens_of(set_idx)[: len(in_cell)]
        first_common = np.full(len(self.sizes), len(prefix))
        np.minimum.at(
            first_common,
            self._holders_of(prefix),
            parent_indices(self._holder_counts[prefix]),
        )
        return matches[in_cell[first_common[matches]]]

    def _position(self, sets: np.ndarray | int, offsets: np.ndarray) -> np.ndarray:
        """Convert offsets among the shared tokens to positions in the full set.

        Tokens unique to a set sort first and are counted in its size, but not stored.
        """
        return self.sizes[sets] - self.lengths[sets] + offsets

    def _tokens_of(self, set_idx: int) -> np.ndarray:
        return self._tokens[self._starts[set_idx] : self._starts[set_idx + 1]]

    def _prefix_in_cell(self, set_idx: int) -> np.ndarray:
        return self._in_cell[
            self._prefix_starts[set_idx] : self._prefix_starts[set_idx + 1]
        ]

    def _holders_of(self, tokens: np.ndarray) -> np.ndarray:
        return self._holders[
            concat_ranges(self._holder_starts[tokens], self._holder_counts[tokens])
        ]

    def _holdings(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of ``tokens`` each set contains."""
        return np.bincount(self._holders_of(tokens), minlength=len(self.sizes))

    def _among(self, tokens: np.ndarray, other_tokens: np.ndarray) -> np.ndarray:
        self._marked[other_tokens] = True
        is_member = self._marked[tokens]
        self._marked[other_tokens] = False
        return is_member


def join_tile(
    rows: pa.Table, cell: int, blocks: tuple[int, int], threshold: Fraction
) -> pa.Table:
    """Join two blocks of a cell, or self-join one block, without materializing the pairs.

    Returns one row per set with a match in this tile: its ``set_id``, the number of matching
    documents (``links``), and the smallest set id in its connected component within the tile
    (``root``). Matches between sets of the same ``family`` are already known and are excluded.
    """
    rows = rows.sort_by("set_id")
    ids, family, copies, block = (
        rows[name].to_numpy() for name in ("set_id", "family", "copies", "block")
    )
    links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    unprocessed = block == blocks[1]
    for set_idx, matches in Tile(rows, cell, threshold).answers(block == blocks[0]):
        unprocessed[set_idx] = False
        matches = matches[unprocessed[matches] & (family[matches] != family[set_idx])]
        links[set_idx] += copies[matches].sum()
        links[matches] += copies[set_idx]
        if (roots[matches] != roots[set_idx]).any():
            to_merge = np.zeros(len(ids), bool)
            to_merge[roots[matches]] = to_merge[roots[set_idx]] = True
            roots[to_merge[roots]] = to_merge.argmax()
    return pa.table({"set_id": ids, "links": links, "root": ids[roots]}).filter(
        links > 0
    )
