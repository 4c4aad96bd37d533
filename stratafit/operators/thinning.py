"""Draw many independent samples of a table in one pass, at a cost proportional to the rows sampled.

A Bernoulli trial for every row and sample is wasteful when the samples are small. Instead, each row
draws a geometrically distributed gap and skips directly to the next sample that includes it.
Draws are seeded by the row key, so samples are independent of partitioning and task retries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stratafit.functions.arrays import GOLDEN_RATIO_64, mix
from stratafit.functions.sql import quoted
from stratafit.operators.cells import columns_to_matrix


@dataclass(frozen=True)
class Thinning:
    """Draws `n_samples` subsamples from every resample of a table, each with a fraction `share` of the weight.

    The input must have the numeric `columns`, a unique `key`, and a `weights` array holding the
    row's count in each resample.
    """

    columns: Sequence[str]
    n_samples: int
    share: float
    seed: int

    def parcels(self, rows: DataFrame) -> DataFrame:
        """Sample each batch and serialize its records into one row per `resample` and `sample` for the shuffle."""
        seeded_df = rows.selectExpr(
            *map(quoted, self.columns),
            "key",
            "weights",
            f"xxhash64(key, {self.seed}) AS lot",
        )
        return seeded_df.mapInArrow(
            self._pack, "resample bigint, sample bigint, records binary"
        )

    def unpack(self, packed: pa.Table) -> np.ndarray:
        """Deserialize one sample into records of `key`, `weight` and `values`, sorted by key."""
        records = np.frombuffer(b"".join(packed["records"].to_pylist()), self._record)
        return records[records["key"].argsort()]

    @property
    def _record(self) -> np.dtype:
        return np.dtype(
            [
                ("key", np.int64),
                ("weight", np.int64),
                ("values", np.float64, (len(self.columns),)),
            ]
        )

    def _pack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            records = np.zeros(len(batch), self._record)
            row_seeds = batch["lot"].to_numpy().view(np.uint64)
            records["key"], records["values"] = batch[
                "key"
            ].to_numpy(), columns_to_matrix(batch, self.columns)
            for resample, weights in enumerate(
                batch["weights"].flatten().to_numpy().reshape(len(batch), -1).T
            ):
                row_idx, sample_idx, sample_weights = draw_sample_weights(
                    mix(row_seeds + resample), weights * self.share, self.n_samples
                )
                if len(row_idx):
                    sampled, (sample_ids, offsets) = records[row_idx], np.unique(
                        sample_idx, return_index=True
                    )
                    sampled["weight"] = sample_weights
                    packed = [part.tobytes() for part in np.split(sampled, offsets[1:])]
                    yield pa.record_batch(
                        {
                            "resample": [resample] * len(packed),
                            "sample": sample_ids,
                            "records": packed,
                        }
                    )


def draw_sample_weights(
    row_seeds: np.ndarray, expected_weights: np.ndarray, n_samples: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stochastically round the expected weights; return row, sample and weight of the nonzero entries, sorted by sample.

    A single row is included at random, while a row representing many duplicates is downweighted proportionally.
    """
    fractional_parts, integer_parts = np.modf(expected_weights)
    always_included = np.flatnonzero(integer_parts)
    flat_indices = [
        (np.arange(n_samples)[:, None] * len(row_seeds) + always_included).ravel()
    ]
    row_idx = np.flatnonzero(fractional_parts)
    rng_states = row_seeds[row_idx]
    sample_idx = np.full(len(row_idx), -1.0)
    while len(row_idx):
        rng_states = rng_states + GOLDEN_RATIO_64
        sample_idx += 1 + np.floor(
            np.log1p(-(mix(rng_states) >> 11).astype(float) / 2**53)
            / np.log1p(-fractional_parts[row_idx])
        )
        in_range = sample_idx < n_samples
        row_idx = row_idx[in_range]
        rng_states = rng_states[in_range]
        sample_idx = sample_idx[in_range]
        flat_indices.append(sample_idx.astype(np.int64) * len(row_seeds) + row_idx)
    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    sample_idx, row_idx = np.divmod(unique_indices, len(row_seeds))
    return (
        row_idx,
        sample_idx,
        np.maximum(integer_parts[row_idx].astype(np.int64), 1) + counts - 1,
    )
