"""Exact nearest-neighbour search that compares each query only with nearby cells.

Rows are shuffled by *region*, a bounded group of adjacent cells. Most neighbours of a single cell's points
lie outside it, so shuffling by cell would replicate each point to dozens of cells instead of a few regions.

1. Each query is compared with the points in its own region to get its search radius (`reach`): a squared
   distance that is guaranteed to contain enough points.
2. The query probes the other regions that its radius intersects. Each returns the points within the radius
   to the query's home block, deduplicated per block rather than repeated per query.
3. Every block now has all neighbours of all its queries, and computes their results in one task.

The number of adjacent regions grows with the total number of regions. After step 1, queries and
returned points are therefore shuffled as compressed batches of many rows each.

A query so distant that its distances tie, or that its radius covers too many cells, would pull all
those points into its block. These *wide* queries produce one row per candidate pair instead. Spark filters
the pairs by the smallest radius found in any cell and prunes them by distance before they reach a task.

Each point has `weights`, the number of rows it represents in each of one or more samples.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stratafit.functions.arrays import counts_to_offsets
from stratafit.functions.sql import quoted, format_identifiers
from stratafit.operators.cells import (
    CellBlocks,
    SpatialPartitioner,
    list_column_to_matrix,
    columns_to_matrix,
)
from stratafit.operators.distances import (
    DENSITY_FACTOR,
    Neighbours,
    find_radius_and_counts,
    find_search_radius,
    iter_pruned_pairs,
    iter_neighbourhoods,
    find_sorted_pairs,
)
from stratafit.operators.joins import lookup_join
from stratafit.operators.parcels import PARCELS_SCHEMA, RowBatchCodec
from stratafit.storage.scratch import materialize, materialized

CELL_SIZE = 1024
# A region contains the cells under one node of the partition tree, at most this many levels up.
REGION_LEVELS = 6
VISITORS_PER_BLOCK = 32_768
# A query that would probe more cells than this is treated as wide.
MAX_VISITS = 256
WIDE_QUERIES_PER_BLOCK = 64

NeighbourReducer = Callable[[pa.Table, pa.Table, Neighbours], pa.Table]
# Reduces rows of `_query`, `_distance` and a point's other columns to a bounded number per query and distance.
CandidateFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class NeighbourIndex:
    """Spatial index of weighted points, each assigned to a `cell`."""

    cells: SpatialPartitioner
    points: DataFrame
    cell_size: int

    @classmethod
    def build(
        cls, points: DataFrame, features: Sequence[str], cell_size: int = CELL_SIZE
    ) -> NeighbourIndex:
        """Index points with finite features and `weights`. Duplicate rows must already be merged."""
        with materialized(points) as stored_points:
            return cls.of_stored(stored_points, features, cell_size)

    @classmethod
    def of_stored(
        cls, points: DataFrame, features: Sequence[str], cell_size: int = CELL_SIZE
    ) -> NeighbourIndex:
        """Like `build`, but without materializing the input first. Use for points that are cheap to rescan."""
        partitioner = SpatialPartitioner.fit(
            points, features, points.count(), cell_size
        )
        return cls(partitioner, materialize(partitioner.assign(points)), cell_size)

    def search(
        self,
        queries: DataFrame,
        k: int,
        reducer: NeighbourReducer,
        schema: str,
        candidate_filter: CandidateFilter,
        radius_fraction: float = 1.0,
    ) -> DataFrame:
        """Call `reducer` with blocks of distinct queries, their candidate points and the query-point pairs.

        A query is paired with all points within a radius that covers a weight of `k` in every
        sample, including ties. A `radius_fraction` below 1 probes only the cells within that
        fraction of the radius, which is cheaper but may miss a few of the farthest neighbours.
        """
        if k < 1:
            raise ValueError(f"The number of neighbours must be at least 1, not {k}.")
        features = self.cells.features
        empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
        # Approximate search skips individual cells, so it does not group them into regions.
        levels = self._region_levels() if radius_fraction >= 1 else 0
        cell_size = self.cell_size
        assigned_queries = materialize(
            _coarsen_cells(self.cells.assign(queries), levels)
        )
        blocks = CellBlocks.split(
            assigned_queries, features, cell_size * 2**levels, 2**levels
        )
        local_points = blocks.copies(_coarsen_cells(self.points, levels))
        search_plans = materialize(
            self._plans(blocks, local_points, k, radius_fraction, levels)
        )
        probes = search_plans.selectExpr(
            "* EXCEPT (cells)", "explode(cells) AS cell"
        ).where("cell <> home")
        local_queries = (
            search_plans.where("NOT is_wide")
            .drop("cells")
            .withColumnsRenamed({"home": "cell", "home_shard": "shard"})
        )
        candidates = local_points.unionByName(
            self._reached_points(probes, k, levels), allowMissingColumns=True
        )
        query_codec = RowBatchCodec.of(local_queries)
        point_codec = RowBatchCodec.of(self.points)

        def reduce_block(query_table: pa.Table, points: pa.Table) -> pa.Table:
            if not len(query_table) or not len(points):
                return empty_result
            query_table = query_codec.unpack(query_table)
            points = point_codec.unpack(points)
            results = [empty_result]
            query_coords = columns_to_matrix(query_table, features)
            point_coords = columns_to_matrix(points, features)
            sq_radius = query_table["reach"].to_numpy()
            for query_idx, point_idx in iter_neighbourhoods(
                query_coords, point_coords, sq_radius, cell_size
            ):
                pairs = find_sorted_pairs(
                    query_coords[query_idx],
                    point_coords[point_idx],
                    sq_radius[query_idx],
                )
                results.append(
                    reducer(
                        query_table.take(query_idx), points.take(point_idx), pairs
                    ).cast(empty_result.schema)
                )
            return pa.concat_tables(results).combine_chunks()

        def reduce_wide_query(points: pa.Table) -> pa.Table:
            points = points.sort_by("_distance")
            pairs = Neighbours(
                np.zeros(len(points), int),
                np.arange(len(points)),
                points["_distance"].to_numpy(),
            )
            return reducer(
                pa.Table.from_struct_array(points["_query"][:1]), points, pairs
            ).cast(empty_result.schema)

        result_df = replace(blocks, rows=query_codec.packed(local_queries)).meet(
            candidates, reduce_block, schema
        )
        wide_queries = search_plans.where("is_wide")
        if not wide_queries.count():
            return result_df
        pairs = candidate_filter(
            self._wide_pairs(
                self._wide_visits(
                    wide_queries.select(*queries.columns, "reach"), radius_fraction
                ),
                k,
            )
        )
        return result_df.union(
            pairs.groupBy("_query").applyInArrow(reduce_wide_query, schema)
        )

    def _region_levels(self) -> int:
        """Return the number of tree levels a region spans, leaving at least one region per core."""
        n_cores = self.points.sparkSession.sparkContext.defaultParallelism
        return min(max(self.cells.depth - n_cores.bit_length(), 0), REGION_LEVELS)

    def _plans(
        self,
        blocks: CellBlocks,
        local_points: DataFrame,
        k: int,
        radius_fraction: float,
        levels: int,
    ) -> DataFrame:
        """Return each query with its `reach`, home block, `is_wide` flag and, unless wide, regions to probe as `cells`."""
        tree = self.cells.cuts
        features = self.cells.features
        cell_size = self.cell_size
        queries = blocks.rows.withColumnsRenamed(
            {"cell": "home", "shard": "home_shard"}
        )
        query_columns = queries.columns

        def plan_probes(query_table: pa.Table, points: pa.Table) -> pa.Table:
            query_coords = columns_to_matrix(query_table, features)
            sq_radius = np.full(len(query_table), np.inf)
            n_candidates = np.zeros(len(query_table))
            if len(points):
                sq_radius, n_candidates = find_radius_and_counts(
                    query_coords,
                    columns_to_matrix(points, features),
                    list_column_to_matrix(points["weights"]),
                    k,
                )
            is_wide = n_candidates > DENSITY_FACTOR * k
            probes = []
            for chunk in np.split(
                np.arange(len(query_coords)),
                range(cell_size, len(query_coords), cell_size),
            ):
                query_idx, cell = tree.value.within(
                    query_coords[chunk], sq_radius[chunk] * radius_fraction**2
                )
                is_wide[chunk] |= (
                    np.bincount(query_idx, minlength=len(chunk)) > MAX_VISITS
                )
                probes.append(
                    np.unique(
                        (chunk[query_idx] << 32 | cell >> levels)[
                            ~is_wide[chunk[query_idx]]
                        ]
                    )
                )
            query_idx, region = np.divmod(np.concatenate(probes), 2**32)
            cells = pa.ListArray.from_arrays(
                counts_to_offsets(np.bincount(query_idx, minlength=len(query_coords))),
                region,
            )
            columns = [
                *query_table.drop_columns("task").columns,
                sq_radius,
                is_wide,
                cells,
            ]
            return pa.table(columns, [*query_columns, "reach", "is_wide", "cells"])

        plan_fields = StructType.fromDDL(
            "reach double, is_wide boolean, cells array<bigint>"
        )
        return blocks.meet(
            local_points, plan_probes, StructType([*queries.schema, *plan_fields])
        )

    def _reached_points(self, probes: DataFrame, k: int, levels: int) -> DataFrame:
        """Return compressed batches of the points within any probe's radius, keyed by the probe's home block."""
        features = self.cells.features
        probes = probes.select(*features, "reach", "home", "home_shard", "cell")
        probe_codec = RowBatchCodec.of(probes)
        point_codec = RowBatchCodec.of(self.points)

        def find_candidates(packed_probes: pa.Table, points: pa.Table) -> pa.Table:
            probe_table = probe_codec.unpack(packed_probes)
            home_keys = np.column_stack(
                [probe_table["home"], probe_table["home_shard"]]
            )
            block_keys, probe_to_block = np.unique(
                home_keys, axis=0, return_inverse=True
            )
            is_candidate = np.zeros((len(block_keys), len(points)), bool)
            if len(points):
                query_coords = columns_to_matrix(probe_table, features)
                point_coords = columns_to_matrix(points, features)
                sq_radius = probe_table["reach"].to_numpy()
                for probe_idx, point_idx in iter_pruned_pairs(
                    query_coords,
                    point_coords,
                    sq_radius,
                    list_column_to_matrix(points["weights"]),
                    k,
                ):
                    is_candidate[probe_to_block[probe_idx], point_idx] = True
            block_idx, point_idx = np.nonzero(is_candidate)
            candidates = (
                points.select(point_codec.contents.names)
                .take(point_idx)
                .append_column("cell", [block_keys[block_idx, 0]])
            )
            return point_codec.pack(
                candidates.append_column("shard", [block_keys[block_idx, 1]])
            )

        # Keep probes from the same home block together to avoid returning duplicate points to it.
        # Probes cross a region's boundary, so their count grows sublinearly with the region's size.
        blocks = CellBlocks.split(
            probes,
            ["home", "home_shard"],
            VISITORS_PER_BLOCK * 2 ** (levels // 2),
            2**levels,
        )
        blocks = replace(blocks, rows=probe_codec.packed(blocks.rows))
        return blocks.meet(
            blocks.copies(_coarsen_cells(self.points, levels)),
            find_candidates,
            PARCELS_SCHEMA,
        )

    def _wide_visits(self, queries: DataFrame, radius_fraction: float) -> DataFrame:
        """Return one row per query and individual `cell` to probe, based on the query's `reach`."""
        tree = self.cells.cuts
        features = self.cells.features

        def generate_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), WIDE_QUERIES_PER_BLOCK):
                    chunk = batch.slice(start, WIDE_QUERIES_PER_BLOCK)
                    query_idx, cell = tree.value.within(
                        columns_to_matrix(chunk, features),
                        chunk["reach"].to_numpy() * radius_fraction**2,
                    )
                    yield chunk.take(query_idx).append_column("cell", pa.array(cell))

        return queries.mapInArrow(
            generate_probes,
            StructType([*queries.schema, *StructType.fromDDL("cell bigint")]),
        )

    def _wide_pairs(self, probes: DataFrame, k: int) -> DataFrame:
        """Return `_query`, `_distance` and the non-feature columns of each point within the query's smallest radius."""
        features = self.cells.features
        query_schema = probes.drop("reach", "cell").schema
        payload_schema = self.points.drop("cell", *features).schema

        def find_pairs(probe_table: pa.Table, points: pa.Table) -> pa.Table:
            sq_radius = probe_table["reach"].to_numpy()
            pairs = Neighbours(*np.zeros((2, 0), int), np.zeros(0))
            if len(probe_table) and len(points):
                query_coords = columns_to_matrix(probe_table, features)
                point_coords = columns_to_matrix(points, features)
                sq_radius = np.minimum(
                    sq_radius,
                    find_search_radius(
                        query_coords,
                        point_coords,
                        list_column_to_matrix(points["weights"]),
                        k,
                    ),
                )
                pairs = find_sorted_pairs(query_coords, point_coords, sq_radius)
            queries = (
                probe_table.select(query_schema.names)
                .to_struct_array()
                .take(pairs.query)
            )
            columns = [
                queries,
                sq_radius[pairs.query],
                pairs.distance,
                *points.select(payload_schema.names).take(pairs.point),
            ]
            return pa.table(
                columns, ["_query", "_reach", "_distance", *payload_schema.names]
            )

        blocks = CellBlocks.split(probes, features, WIDE_QUERIES_PER_BLOCK)
        schema = f"_query struct<{query_schema.toDDL()}>, _reach double, _distance double, {payload_schema.toDDL()}"
        pairs = materialize(blocks.meet(blocks.copies(self.points), find_pairs, schema))
        min_radii = materialize(
            pairs.groupBy("_query").agg(
                F.expr("min(_reach) AS _reach"), F.expr("count(*) AS n")
            )
        )
        pairs_with_radius = lookup_join(
            pairs.drop("_reach"), min_radii.drop("n"), "_query", counts=min_radii
        )
        return pairs_with_radius.where("_distance <= _reach").drop("_reach")


def _coarsen_cells(rows: DataFrame, levels: int) -> DataFrame:
    """Replace each row's `cell` with its ancestor `levels` levels up the partition tree."""
    return rows.withColumn("cell", F.shiftright("cell", levels))


def add_tied_weights(pairs: DataFrame) -> DataFrame:
    """Merge pairs that differ only in `weights`, summing the weights element-wise."""
    keys = [name for name in pairs.columns if name != "weights"]
    sums = (
        pairs.selectExpr("*", "posexplode(weights) AS (i, w)")
        .groupBy(*keys, "i")
        .agg(F.expr("sum(w) AS w"))
    )
    return sums.groupBy(*keys).agg(
        F.expr("sort_array(collect_list(struct(i, w))).w AS weights")
    )


def knn_join(
    queries: DataFrame,
    rows: DataFrame,
    features: Sequence[str],
    id_column: str,
    k: int,
    radius_fraction: float = 1.0,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Join each query to its `k` nearest rows, breaking distance ties by lowest id.

    Adds the rank `place`, `distance` and a `neighbour` struct of the row's non-feature columns.
    Spark limits a group of tied rows to `k` before the shuffle only if `k` is within
    `spark.sql.optimizer.windowGroupLimitThreshold`, so raise that setting for `k` above 1,000.
    """
    neighbour_fields = format_identifiers(
        [id_column, *(c for c in rows.columns if c not in (id_column, *features))]
    )
    # Among rows with identical features, only the k lowest ids can be in the k nearest.
    duplicate_rank = F.row_number().over(
        Window.partitionBy(*features).orderBy(id_column)
    )
    points = (
        rows.withColumn("_copy_no", duplicate_rank)
        .where(f"_copy_no <= {k}")
        .selectExpr(
            *map(quoted, features),
            f"struct({neighbour_fields}) AS neighbour",
            "array(1L) AS weights",
        )
    )

    def select_nearest(
        query_table: pa.Table, candidates: pa.Table, pairs: Neighbours
    ) -> pa.Table:
        ids = np.asarray(candidates["neighbour"].combine_chunks().field(0))
        order = np.lexsort([ids[pairs.point], pairs.distance, pairs.query])
        rank = np.arange(1, len(order) + 1) - np.searchsorted(pairs.query, pairs.query)
        top_k_idx = order[rank <= k]
        result = query_table.select(features).take(pairs.query[top_k_idx])
        result = result.append_column(
            "neighbour", candidates["neighbour"].take(pairs.point[top_k_idx])
        )
        result = result.append_column("place", [rank[rank <= k].astype(np.int32)])
        return result.append_column("distance", [np.sqrt(pairs.distance[top_k_idx])])

    def filter_top_k(pairs: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("_query").orderBy("_distance", "neighbour")
        )
        return pairs.withColumn("_place", rank).where(f"_place <= {k}")

    columns_ddl = ", ".join(
        f"{quoted(name)} {data_type}"
        for name, data_type in points.drop("weights").dtypes
    )
    index = NeighbourIndex.build(points, features, cell_size)
    schema = f"{columns_ddl}, place int, distance double"
    nearest = index.search(
        queries.select(*features).distinct(),
        k,
        select_nearest,
        schema,
        filter_top_k,
        radius_fraction,
    )
    return lookup_join(queries, materialize(nearest), features, "inner")
