"""A minimal perfect hash over a fixed set of byte strings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from stratafit.functions.arrays import mix
from stratafit.llm.arrays import hash_spans, unpack_bytes


class MinimalPerfectHash:
    """Maps n distinct keys to unique slots in 0 .. n - 1. Unknown strings map to an arbitrary slot in that range.

    Each level hashes the remaining keys into as many buckets as there are keys. Buckets with exactly
    one key are marked, and colliding keys move on to the next level. A key's slot is the rank of its
    bucket among all marked buckets.
    See Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets" (2017).
    """

    def __init__(self, keys: pa.Array):
        hashes = _hash_strings(keys)
        if len(np.unique(hashes)) < len(hashes):
            raise ValueError("The keys must be distinct.")
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        while len(hashes):
            buckets = _bucket_indices(hashes, len(self._levels), len(hashes))
            is_singleton = np.bincount(buckets, minlength=len(hashes)) == 1
            slots = (
                len(keys) - len(hashes) + np.cumsum(is_singleton, dtype=np.int32) - 1
            )
            self._levels.append((is_singleton, slots))
            hashes = hashes[~is_singleton[buckets]]

    def slots(self, strings: pa.Array) -> np.ndarray:
        """Return the slot of each string. To test membership, compare the string with the key stored in that slot."""
        hashes = _hash_strings(strings)
        pending = np.arange(len(strings))
        result = np.zeros(len(strings), np.int32)
        for level, (is_singleton, slots) in enumerate(self._levels):
            buckets = _bucket_indices(hashes[pending], level, len(slots))
            is_hit = is_singleton[buckets]
            result[pending[is_hit]] = slots[buckets[is_hit]]
            pending = pending[~is_hit]
        return result


def _hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = unpack_bytes(strings)
    return hash_spans(data, offsets[:-1], offsets[1:])


def _bucket_indices(hashes: np.ndarray, level: int, n_buckets: int) -> np.ndarray:
    return (mix(hashes + np.uint64(level)) % np.uint64(n_buckets)).astype(np.intp)
