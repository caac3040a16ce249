"""Locality-sensitive hashing (LSH) and exact edit distance for word sequences.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each
step emits the current word, and a random bit derived from the step and that word decides whether
the pointer advances. Walks over similar sequences resynchronise after an edit, so a small edit
distance becomes a small Hamming distance. Sampling a few coordinates of the embedding then gives
LSH keys that similar sequences are likely to share (Zhang and Zhang, "EmbedJoin", 2017).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np

from loanbook.llm.arrays import sizes_to_offsets

_KEYS_PER_WALK = 8
_SAMPLES_PER_KEY = 3
_WALKS_PER_ROUND = 2

# (has new word, keeps original word) at a position after a substitution, insertion and deletion.
_EDIT_OPERATIONS = np.array([(True, False), (True, True), (False, False)])

# Maximum number of embedding coordinates held in memory at once.
_BLOCK_CELLS = 1 << 21


@dataclass(frozen=True)
class CgkHash:
    """CGK random walks for fixed-length windows, and the coordinates sampled for each LSH key.

    `coins` holds an odd multiplier per step and walk. `steps` and `factors` are indexed by walk,
    key and sample, and hold the sampled step and the multiplier applied to its word hash.
    """

    coins: np.ndarray
    steps: np.ndarray
    factors: np.ndarray

    @classmethod
    def draw(cls, length: int, num_walks: int, rng: np.random.Generator) -> CgkHash:
        # A pointer advances every second step on average, so a walk is twice the window length.
        shape = (num_walks, _KEYS_PER_WALK, _SAMPLES_PER_KEY)
        num_steps = 2 * length
        coins, factors = (
            _random_odd_integers(size, rng) for size in ((num_steps, num_walks), shape)
        )
        return cls(coins, rng.integers(num_steps, size=shape), factors)

    @property
    def block_size(self) -> int:
        """Number of windows to hash per call."""
        return _BLOCK_CELLS // max(self.coins.size, self.steps.size) + 1

    def embed(
        self, word_hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return the word hash emitted per step, walk and window, or 0 past the window's end."""
        pointers = np.tile(starts, (self.coins.shape[1], 1))
        embedding = np.empty((*self.coins.shape, len(starts)), np.uint64)
        for emitted, coins in zip(embedding, self.coins[:, :, None]):
            np.multiply(
                word_hashes.take(pointers, mode="clip"), pointers < stops, out=emitted
            )
            pointers += (emitted * coins).view(np.int64) < 0
        return embedding

    def keys(
        self, word_hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return a row of keys per window, zeroing uninformative keys sampled past its end."""
        walk_idx = np.arange(len(self.steps))[:, None, None]
        samples = self.embed(word_hashes, starts, stops)[self.steps, walk_idx]
        keys = (samples * self.factors[..., None]).sum(axis=2) * samples.all(axis=2)
        return np.vstack(keys).T


def calibrate_hash(length: int, num_edits: int, recall: float, seed: int) -> CgkHash:
    """Add random walks until the hash reaches the target `recall` at `num_edits` edits.

    The theoretical bounds are far too loose for sentences, so recall is measured empirically for
    each edit operation. If all 3 / (1 - `recall`) edited copies share a key with their original,
    the target is met with about 95% confidence. A trial checks only the first and last window of
    its copy, whereas a real search also checks every window in between.
    """
    rng = np.random.default_rng([seed, length])
    originals, copies, offsets = _generate_edit_trials(
        length, num_edits, ceil(3 / (1 - recall)), rng
    )
    missed, hashers = np.arange(len(offsets) - 1), []
    while len(missed):
        hashers.append(CgkHash.draw(length, _WALKS_PER_ROUND, rng))
        original_keys = hashers[-1].keys(
            originals, missed * length, (missed + 1) * length
        )
        for starts in (offsets[:-1], offsets[1:] - length):
            keys = hashers[-1].keys(copies, starts[missed], starts[missed] + length)
            unmatched = ~((keys == original_keys) & (original_keys != 0)).any(axis=1)
            missed = missed[unmatched]
            original_keys = original_keys[unmatched]
    return CgkHash(
        np.hstack([hasher.coins for hasher in hashers]),
        np.vstack([hasher.steps for hasher in hashers]),
        np.vstack([hasher.factors for hasher in hashers]),
    )


def substring_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance from `pattern` to any substring of `text`.

    Uses Myers' bit-vector algorithm (1999).
    """
    match_masks = defaultdict(int)
    for index, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << index
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        matches = match_masks.get(symbol, 0) | vert_neg
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) & full_mask
        horiz_neg = diag_zero & vert_pos
        distance += (horiz_pos >> last_row) - (horiz_neg >> last_row)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


def _generate_edit_trials(
    length: int, num_edits: int, num_trials: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return flat arrays of random sequences and their edited copies, plus the copies' offsets.

    Each edit operation gets `num_trials` copies with evenly spaced edits, which leaves the walks no
    room to resynchronise. Another `num_trials` copies mix the operations at random positions.
    """
    spaced_positions = (
        (np.arange(num_edits) + rng.random((len(_EDIT_OPERATIONS) * num_trials, 1)))
        * length
        / max(num_edits, 1)
    )
    random_positions = rng.random((num_trials, length)).argsort(axis=1)[:, :num_edits]
    positions = np.vstack((spaced_positions.astype(int), random_positions))
    operations = rng.integers(len(_EDIT_OPERATIONS), size=positions.shape)
    operations[:-num_trials] = np.repeat(np.arange(len(_EDIT_OPERATIONS)), num_trials)[
        :, None
    ]

    words = _random_odd_integers((len(positions), length, 2), rng)
    present = np.tile([False, True], (len(positions), length, 1))
    present[np.arange(len(positions))[:, None], positions] = _EDIT_OPERATIONS[
        operations
    ]
    return (
        words[..., 1].ravel(),
        words[present],
        sizes_to_offsets(present.sum(axis=(1, 2))),
    )


def _random_odd_integers(
    shape: int | tuple[int, ...], rng: np.random.Generator
) -> np.ndarray:
    return rng.bit_generator.random_raw(shape) | np.uint64(1)
