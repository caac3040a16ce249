"""Suffix arrays and longest common prefix (LCP) arrays, which together represent suffix trees.

The leaves of the tree are the suffixes in sorted order. An internal node at depth `d` is an
interval of adjacent suffixes whose LCP lengths are all at least `d` (Abouelhoda, Kurtz and
Ohlebusch, "Replacing Suffix Trees with Enhanced Suffix Arrays", 2004).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SuffixArray:
    """`order` holds the start positions of the sorted suffixes, and `lcp[i]` is the LCP length of
    `order[i]` and its predecessor. `lcp` has one more entry than `order` and is 0 at both ends.
    """

    order: np.ndarray
    lcp: np.ndarray

    def longest_repeats(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each position.

        This is the depth of the innermost LCP interval containing the suffix (its leaf's parent).
        """
        return self._by_position(np.maximum(self.lcp[:-1], self.lcp[1:]))

    def least_below_deep_node(self, depth: int, values: np.ndarray) -> np.ndarray:
        """Return, per position, the minimum value under its highest ancestor at least `depth` deep.

        That node's leaves are all the occurrences of the suffix's first `depth` symbols. A suffix
        without such an ancestor keeps its own value.
        """
        interval_offsets = np.flatnonzero(self.lcp < depth)
        min_values = np.minimum.reduceat(values[self.order], interval_offsets[:-1])
        return self._by_position(np.repeat(min_values, np.diff(interval_offsets)))

    def _by_position(self, values_by_rank: np.ndarray) -> np.ndarray:
        values = np.empty_like(values_by_rank)
        values[self.order] = values_by_rank
        return values


def build_suffix_array(symbols: np.ndarray, offsets: np.ndarray) -> SuffixArray:
    """Build a suffix array over the sequences of non-negative `symbols` delimited by `offsets`.

    Each sequence ends with a unique sentinel, so common prefixes never cross sequence boundaries.
    """
    sentinels = np.arange(1 - len(offsets), 0)
    terminated = np.insert(symbols.astype(np.int64), offsets[1:], sentinels)
    order, ranks, rounds_tied = _sort_by_doubling(terminated)

    lcp = np.zeros(len(terminated) + 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        indices = np.flatnonzero(rounds_tied > level)
        match_lengths = lcp[indices]
        is_match = (
            rank[order[indices] + match_lengths]
            == rank[order[indices - 1] + match_lengths]
        )
        lcp[indices[is_match]] += 1 << level

    # Sentinels are negative, so their suffixes sort first.
    original_positions = np.cumsum(terminated >= 0) - 1
    return SuffixArray(
        original_positions[order[len(sentinels) :]], lcp[len(sentinels) :]
    )


def _sort_by_doubling(
    symbols: np.ndarray,
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Sort suffixes by prefix doubling (1, 2, 4, ... symbols), re-sorting only ties in each round.

    Returns the sort order, the ranks after each round, and the number of rounds in which each
    sorted position was tied with its predecessor.
    """
    size = len(symbols)
    order = np.arange(size)
    tied_indices = np.arange(size)
    rank = np.zeros(size, np.int32)
    ranks = []
    rounds_tied = np.zeros(size, np.int8)
    keys, suffixes = symbols, order
    while len(tied_indices):
        sort_indices = np.argsort(keys)
        keys = keys[sort_indices]
        suffixes = suffixes[sort_indices]
        order[tied_indices] = suffixes
        is_boundary = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        rank[suffixes] = np.maximum.accumulate(tied_indices * is_boundary[:-1])
        rounds_tied[tied_indices[~is_boundary[:-1]]] += 1

        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        tied_indices = tied_indices[is_tied]
        suffixes = suffixes[is_tied]
        keys = (
            rank[suffixes].astype(np.int64) * size + rank[suffixes + (1 << len(ranks))]
        )
        ranks.append(rank.copy())
    return order, ranks, rounds_tied
