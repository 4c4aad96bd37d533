"""The top level of a metric index: regions with covering radii, used to prune the search space of a query."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratafit.functions.arrays import counts_to_offsets
from stratafit.llm.arrays import pack_lists, pack_struct, to_padded_matrix

# Regions are serialised with each task, so their number is capped. Larger datasets get more shards per region.
MAX_REGIONS = 1024
SAMPLE_PER_REGION = 16
# Relative tolerance added to score bounds so that floating-point error never prunes a valid result.
ROUNDING_MARGIN = 1e-6

LOCATION_SCHEMA = "region long, distance double, norm double"


class Regions(NamedTuple):
    """The centre, covering radius, maximum vector norm and shard offsets of each region."""

    centres: np.ndarray
    radii: np.ndarray
    longest: np.ndarray
    shards: np.ndarray

    @classmethod
    def measure(
        cls, centres: np.ndarray, assignments: DataFrame, shard_size: int
    ) -> Regions:
        """Compute each region's radius and maximum norm from its assigned vectors, and allocate shards by row count."""
        region_stats = (
            assignments.groupBy("region")
            .agg(F.count("*"), F.max("distance"), F.max("norm"))
            .toArrow()
        )
        region, *aggregates = (column.to_numpy() for column in region_stats.columns)
        sizes, radii, max_norms = (
            np.bincount(region, values, len(centres)) for values in aggregates
        )
        return cls(
            centres,
            radii,
            max_norms,
            counts_to_offsets(np.ceil(sizes / shard_size).astype(np.int64)),
        )

    def shards_of(self, region: Column) -> Column:
        """Return the shard ids of a region, which must be non-empty."""
        offsets = F.lit(self.shards.tolist())
        return F.sequence(offsets[region], offsets[region + 1] - 1)

    def shard_for(self, region: Column, row_id: Column) -> Column:
        """Assign a row to one of its region's shards by hashing its id, which avoids skew from duplicate vectors."""
        offsets = F.lit(self.shards.tolist())
        return (
            offsets[region]
            + F.pmod(F.xxhash64(row_id), offsets[region + 1] - offsets[region])
        ).cast("int")

    def most_promising(self, queries: pa.Array) -> pa.Array:
        """For each query, return the non-empty region whose centre has the highest inner product with it."""
        non_empty = np.flatnonzero(np.diff(self.shards))
        dim = self.centres.shape[1]
        return pa.array(
            non_empty[
                (
                    to_padded_matrix(queries, dim)[:, :dim] @ self.centres[non_empty].T
                ).argmax(axis=1)
            ]
        )

    def within_reach(self, queries: pa.Array, min_scores: pa.Array) -> pa.Array:
        """For each query, return the non-empty regions whose score upper bound is at least its minimum score."""
        dim = self.centres.shape[1]
        points = to_padded_matrix(queries, dim).astype(float)
        norms = np.linalg.norm(points, axis=1, keepdims=True)
        upper_bounds = np.minimum(
            points[:, :dim] @ self.centres.T + norms * self.radii, norms * self.longest
        )
        upper_bounds += ROUNDING_MARGIN * norms * (self.longest + self.radii)
        is_candidate = ~(upper_bounds < min_scores.to_numpy()[:, None]) & (
            np.diff(self.shards) > 0
        )
        return pack_lists(
            is_candidate.nonzero()[1], counts_to_offsets(is_candidate.sum(axis=1))
        )


def choose_centres(df: DataFrame, n_rows: int, shard_size: int) -> np.ndarray:
    """Sample rows by hashing `id`, split the sample into equal partitions and return their centroids (at least one)."""
    n_regions = min(
        max(
            math.ceil(n_rows / shard_size),
            df.sparkSession.sparkContext.defaultParallelism,
        ),
        MAX_REGIONS,
    )
    sample_size = SAMPLE_PER_REGION * n_regions
    sample = (
        df.filter(f"pmod(xxhash64(id, 1), {max(n_rows, 1)}) < {sample_size}")
        .sort("id")
        .limit(2 * sample_size)
        .toArrow()
    )
    points = (
        to_padded_matrix(sample["vector"]).astype(float)
        if len(sample)
        else np.zeros((1, 0))
    )
    partitions = partition(points, np.arange(len(points)), min(n_regions, len(points)))
    return np.array([points[indices].mean(axis=0) for indices in partitions])


def locate(centres: np.ndarray, vectors: pa.Array) -> pa.Array:
    """Assign each vector to its nearest centre, returning its `region`, `distance` to that centre and `norm`."""
    points = to_padded_matrix(vectors, centres.shape[1]).astype(float)
    centres = np.pad(centres, ((0, 0), (0, points.shape[1] - centres.shape[1])))
    region = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
    return pack_struct(
        region=region,
        distance=distances(points, centres[region]),
        norm=distances(points, 0),
    )


def partition(
    points: np.ndarray, indices: np.ndarray, n_partitions: int
) -> list[np.ndarray]:
    """Split `indices` into equal partitions by recursively bisecting along the axis between two distant points."""
    if n_partitions == 1:
        return [indices]
    subset = points[indices]
    left_pivot = subset[distances(subset, subset[0]).argmax()]
    right_pivot = subset[distances(subset, left_pivot).argmax()]
    ordered = indices[np.argsort(subset @ (right_pivot - left_pivot), kind="stable")]
    n_left = n_partitions // 2
    split_index = len(indices) * n_left // n_partitions
    return partition(points, ordered[:split_index], n_left) + partition(
        points, ordered[split_index:], n_partitions - n_left
    )


def distances(points: np.ndarray, centre: np.ndarray | float) -> np.ndarray:
    """Return the Euclidean distance from each point to `centre`."""
    return np.linalg.norm(points - centre, axis=1)
