"""Locality-sensitive hashing (LSH) and exact computation of word-level edit distance.

The CGK embedding is a random walk over a sequence. Each step emits the current symbol and advances
only if a pseudorandom bit, determined by the step and the symbol, is set. Walks over similar sequences
resynchronize after an edit, so a small edit distance maps to a small Hamming distance. Each LSH key
samples a few positions of a walk; using many walks and samples raises the collision probability.

See Chakraborty, Goldenberg and Koucky, "Streaming Algorithms for Embedding and Computing Edit
Distance in the Low Distance Regime" (2016), and Zhang and Zhang, "EmbedJoin" (2017).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from stratafit.llm.arrays import random_odd_multipliers

POSITIONS_PER_KEY = 4
KEYS_PER_WALK = 8
MAX_WALKS = 512
TRIALS = 1000


def embed(windows: np.ndarray, walks: range) -> np.ndarray:
    """Compute the CGK embedding of each row for the given walks, with shape (steps, walks, rows).

    Each walk takes twice as many steps as there are symbols, enough to consume the row on average.
    Steps past the end of the row emit zeros.
    """
    n_rows, length = windows.shape
    multipliers = random_odd_multipliers(3, walks.stop, 2 * length)[walks.start :]
    symbols = np.pad(windows, ((0, 0), (0, 1))).ravel()
    positions = np.tile(np.arange(n_rows) * (length + 1), (len(walks), 1))
    embeddings = np.empty((2 * length, len(walks), n_rows), np.uint64)
    for step_symbols, step_multipliers in zip(embeddings, multipliers.T):
        step_symbols[:] = symbols[positions]
        positions += ((step_symbols * step_multipliers[:, None]) >> 63).view(np.int64)
    return embeddings


def compute_walk_keys(windows: np.ndarray, walks: range) -> np.ndarray:
    """Compute the LSH keys of each row, with shape (keys, rows). No key samples only padding."""
    length = windows.shape[1]
    multipliers = random_odd_multipliers(
        4, walks.stop, KEYS_PER_WALK, POSITIONS_PER_KEY
    )[walks.start :]
    steps = (multipliers >> 32).astype(np.int64) % (
        [length] + [2 * length] * (POSITIONS_PER_KEY - 1)
    )
    sampled = embed(windows, walks)[steps, np.arange(len(walks))[:, None, None]]
    return (sampled * multipliers[..., None]).sum(axis=2).reshape(-1, len(windows))


def estimate_walks_for_recall(length: int, n_edits: int, recall: float) -> int:
    """Estimate the walks needed for a `recall` fraction of randomly edited sequences to collide with the original."""
    rng = np.random.default_rng(length)
    originals = rng.integers(1, 2**64, (TRIALS, length + n_edits), np.uint64)
    edited, positions = originals, np.arange(length + n_edits)
    for _ in range(n_edits):
        pos = rng.integers(length, size=(TRIALS, 1))
        shift = rng.integers(-1, 2, (TRIALS, 1))
        shifted = np.take_along_axis(
            edited,
            np.clip(positions + shift * (positions >= pos), 0, positions[-1]),
            axis=1,
        )
        edited = np.where(
            (positions == pos) & (shift <= 0),
            rng.integers(1, 2**64, (TRIALS, 1), np.uint64),
            shifted,
        )
    missed = np.arange(TRIALS)
    for n_walks in range(4, MAX_WALKS + 1, 4):
        keys, edited_keys = (
            compute_walk_keys(rows[missed, :length], range(n_walks - 4, n_walks))
            for rows in (originals, edited)
        )
        missed = missed[~(keys == edited_keys).any(axis=0)]
        if len(missed) <= (1 - recall) * TRIALS:
            return n_walks
    raise ValueError(
        f"{MAX_WALKS} walks do not reach a recall of {recall} at {n_edits} edits in {length} words."
    )


def substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the exact minimum edit distance between the pattern and any substring of the text.

    Uses Myers' bit-vector algorithm (1999), which stores the positive and negative vertical and
    horizontal deltas of the dynamic programming matrix as one bit per pattern symbol.
    """
    symbol_masks: dict[int, int] = {}
    for i, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << i
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        matches = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        min_distance = min(min_distance, distance)
        horiz_pos <<= 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return min_distance
