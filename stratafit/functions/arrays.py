"""Executor-side NumPy helpers for deterministic pseudorandom values and ragged arrays."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_SAMPLES_PER_SPLIT = 64


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(counts: np.ndarray, starts: np.ndarray | int = 0) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def split_at_median(points: np.ndarray, indices: np.ndarray) -> list[np.ndarray]:
    """Split row indices at the median of the axis with the largest spread. Requires at least two finite points."""
    sample = (
        np.sort(points[indices[:: len(indices) // _SAMPLES_PER_SPLIT + 1]], axis=0) / 2
    )
    axis = (sample[-1 - len(sample) // 8] - sample[len(sample) // 8]).argmax()
    indices = indices[points[indices, axis].argpartition(len(indices) // 2)]
    return [indices[: len(indices) // 2], indices[len(indices) // 2 :]]


def partition_by_proximity(points: np.ndarray, max_size: int) -> list[np.ndarray]:
    """Partition finite points into groups of at most `max_size` nearby points and return their row indices."""
    groups = [np.arange(len(points))] if len(points) else []
    while any(len(idx) > max_size for idx in groups):
        groups = [
            half
            for idx in groups
            for half in (split_at_median(points, idx) if len(idx) > max_size else [idx])
        ]
    return groups
