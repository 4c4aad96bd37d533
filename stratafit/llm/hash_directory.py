"""The directory of an extendible-hash index (Fagin, Nievergelt, Pippenger and Strong, 1979).

The leading `depth` bits of a key select a slot. A bucket of local depth d holds all keys with the same
d-bit prefix, so it covers a contiguous range of keys and slots. Its first slot serves as the bucket id.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY_BITS = 63
# Cap the depth because the directory is broadcast. Buckets at this depth exceed their capacity instead of splitting.
MAX_DEPTH = 20
NEVER_WRITTEN = -1


class HashDirectory(NamedTuple):
    """Maps each slot to its bucket's local depth and the number of the write batch that holds the bucket's entries."""

    local_depths: np.ndarray
    writes: np.ndarray

    @classmethod
    def empty(cls) -> HashDirectory:
        """Create a directory with a single bucket covering all keys."""
        return cls(np.array([0]), np.array([NEVER_WRITTEN]))

    @property
    def depth(self) -> int:
        """The global depth: the number of key bits used to select a slot."""
        return len(self.local_depths).bit_length() - 1

    @property
    def buckets(self) -> np.ndarray:
        """The bucket id of each slot."""
        unused_bits = self.depth - self.local_depths
        return np.arange(len(unused_bits)) >> unused_bits << unused_bits

    def split(self, key_counts: np.ndarray, capacity: int) -> HashDirectory | None:
        """Split each overflowing bucket as many times as its key count requires. Return None if nothing is split.

        `key_counts` holds each bucket's key count, indexed by its first slot. The directory doubles for
        every bit that a bucket needs beyond the global depth.
        """
        n_splits = np.ceil(np.log2(np.maximum(key_counts / capacity, 1))).astype(
            np.int64
        )
        local_depths = np.minimum(self.local_depths + n_splits[self.buckets], MAX_DEPTH)
        if np.array_equal(local_depths, self.local_depths):
            return None
        growth_factor = 2 ** (local_depths.max() - self.depth)
        return HashDirectory(
            local_depths.repeat(growth_factor), self.writes.repeat(growth_factor)
        )

    def attach(self, df: DataFrame, **slot_columns: np.ndarray) -> DataFrame:
        """Broadcast-join per-slot arrays onto `df` as columns, using the slot of each row's `key`."""
        lookup_df = df.sparkSession.createDataFrame(
            pa.table({"slot": np.arange(2**self.depth), **slot_columns})
        )
        df_with_slot = df.withColumn("slot", F.shiftright("key", KEY_BITS - self.depth))
        return df_with_slot.join(F.broadcast(lookup_df), "slot", "left").drop("slot")
