"""Locality-sensitive hashing (LSH) and exact edit distance for sequences of 64-bit symbols.

The CGK embedding (Chakraborty et al., 2016) is a random walk over a sequence. Each step emits the
current symbol, and a random bit derived from the step and the symbol decides whether to advance.
After an edit, two walks diverge until they reach the same symbol at the same step, and then stay
synchronized. This maps a small edit distance to a small Hamming distance, for which sampling
positions gives a locality-sensitive hash.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_KEYS_PER_WALK = 6
_POSITIONS_PER_KEY = 3
# A walk averages two steps per symbol. Using fewer means it rarely runs past the end of the input.
_STEPS_PER_SYMBOL = 1.75
_NUM_TRIALS = 1000
_WALKS_PER_TRY = 8


@dataclass(frozen=True)
class WalkHasher:
    """Computes LSH keys for fixed-width windows from multiple independent CGK walks."""

    coins: (
        np.ndarray
    )  # (step, walk): odd multipliers that hash a symbol to an advance/stay bit
    samples: np.ndarray  # (walk, key, position): the steps sampled for each key

    @classmethod
    def random(cls, width: int, num_walks: int, rng: np.random.Generator) -> WalkHasher:
        """Create a hasher with `num_walks` walks. Each key samples nearby, non-adjacent steps."""
        num_steps = max(round(_STEPS_PER_SYMBOL * width), 1)
        multipliers = (
            rng.integers(1 << 64, size=(num_steps, num_walks), dtype=np.uint64) | 1
        )
        gaps = rng.integers(3, 7, (num_walks, _KEYS_PER_WALK, _POSITIONS_PER_KEY))
        gaps[..., 0] = 0
        spans = gaps.sum(axis=2, keepdims=True)
        starts = rng.integers(np.maximum(num_steps - spans, 1))
        return cls(multipliers, np.minimum(starts + gaps.cumsum(axis=2), num_steps - 1))

    @classmethod
    def for_recall(cls, width: int, num_edits: int, recall: float) -> WalkHasher:
        """Create a hasher with the fewest walks needed to reach `recall`.

        Recall is estimated as the collision rate of random pairs that are `num_edits` edits apart.
        """
        rng = np.random.default_rng(width)
        originals, edited = generate_edited_pairs(width, num_edits, _NUM_TRIALS, rng)
        hashers = []
        collisions = np.empty((_NUM_TRIALS, 0), bool)
        while collisions.any(axis=1).mean() < recall:
            hashers.append(cls.random(width, _WALKS_PER_TRY, rng))
            key_matches = hashers[-1].keys(originals) == hashers[-1].keys(edited)
            collisions = np.hstack([collisions, key_matches.any(axis=2)])
        cumulative_recall = np.logical_or.accumulate(collisions, axis=1).mean(axis=0)
        num_walks = np.searchsorted(cumulative_recall, recall) + 1
        multipliers = np.hstack([hasher.coins for hasher in hashers])[:, :num_walks]
        return cls(
            multipliers, np.vstack([hasher.samples for hasher in hashers])[:num_walks]
        )

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return CGK embeddings with shape (step, window, walk), zero-padded past a window's end."""
        num_windows, width = windows.shape
        symbols = np.pad(windows, ((0, 0), (0, 1))).ravel()
        num_walks = self.coins.shape[1]
        positions = np.repeat(np.arange(num_windows) * (width + 1), num_walks).reshape(
            num_windows, num_walks
        )
        embeddings = np.empty((len(self.coins), num_windows, num_walks), np.uint64)
        for step_output, multipliers in zip(embeddings, self.coins):
            step_output[:] = symbols[positions]
            positions += (step_output * multipliers).view(np.int64) < 0
        return embeddings

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return LSH keys with shape (window, walk, key)."""
        walk_idx = np.arange(len(self.samples))[:, None, None]
        sampled = self.embed(windows)[self.samples, :, walk_idx]
        keys = (sampled * self.coins[self.samples, walk_idx][..., None]).sum(axis=2)
        return keys.transpose(2, 0, 1)


def generate_edited_pairs(
    width: int, num_edits: int, num_pairs: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return random windows and copies with `num_edits` substitutions, insertions or deletions."""
    symbols = rng.integers(1, 1 << 64, (num_pairs, width + 2 * num_edits), np.uint64)
    edited = []
    for row in symbols.tolist():
        new_symbols = [row.pop() for _ in range(num_edits)]
        positions = np.sort(rng.choice(width, num_edits, replace=False))[::-1]
        for pos, edit_type in zip(positions, rng.integers(3, size=num_edits)):
            row[pos : pos + 1] = ([new_symbols[-1]], [new_symbols[-1], row[pos]], [])[
                edit_type
            ]
            new_symbols.pop()
        edited.append(row[:width])
    return symbols[:, :width], np.array(edited, np.uint64)


def find_best_substring_match(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return (edit distance, end offset) of the first best match of `pattern` within `text`.

    Uses Myers' bit-parallel algorithm: `v_pos` and `v_neg` are bitmasks of the rows where the
    vertical delta in the current column of the dynamic programming matrix is +1 or -1.
    """
    symbol_masks = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_row & 1) - (h_neg >> last_row & 1)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = diag_zero & h_pos << 1 & full_mask
        if distance < best[0]:
            best = distance, end
    return best
