"""Spatial partitioning of the feature space into cells that each fit in one task.

Nearest-neighbour search needs nearby rows to be co-located. The space is split recursively at medians,
as in a k-d tree, until each cell holds a bounded number of rows. Callers deduplicate rows first, so that
duplicates cannot push a cell over that bound.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stratafit.functions.sql import format_identifiers
from stratafit.operators.joins import lookup_join
from stratafit.storage.scratch import materialize

# The tree is broadcast, and this depth caps it at 2^24 splits of 10 bytes each. Beyond 16 million
# cells, the cell size grows instead of the cell count.
MAX_DEPTH = 24
LEVELS_PER_PASS = 10
GUIDE_ROWS_PER_CELL = 64
# Each task sorts the rows of its blocks. This many blocks fit in memory if each targets a single cell.
BLOCKS_PER_TASK = 32

ROOT_CELL = 1
_CUTS_SCHEMA = "node bigint, axis bigint, value double"

# Prime stride for distributing cells with different shard counts across tasks.
_UNEVEN_STRIDE = 1_000_003


def columns_to_matrix(
    table: pa.Table | pa.RecordBatch, columns: Sequence[str]
) -> np.ndarray:
    """Stack the given columns into a matrix of doubles."""
    return np.column_stack([np.asarray(table[name], dtype=float) for name in columns])


def list_column_to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


@dataclass(frozen=True)
class KDTree:
    """A complete binary tree of splits. Node i has children 2i and 2i + 1; leaves are cells.

    Points below a node's split value go to its left child, so an infinite value means no split.
    """

    axis: np.ndarray
    value: np.ndarray

    @classmethod
    def from_table(cls, cuts: pa.Table, depth: int) -> KDTree:
        """Build the tree from rows of `node`, `axis` and `value`."""
        axis = np.zeros(2**depth, np.int16)
        value = np.full(2**depth, np.inf)
        nodes = cuts["node"].to_numpy()
        axis[nodes], value[nodes] = cuts["axis"].to_numpy(), cuts["value"].to_numpy()
        return cls(axis, value)

    def to_table(self) -> pa.Table:
        """Serialise the tree to the format that `from_table` reads."""
        nodes = np.flatnonzero(np.isfinite(self.value))
        return pa.table(
            {
                "node": nodes,
                "axis": self.axis[nodes].astype(int),
                "value": self.value[nodes],
            }
        )

    @property
    def depth(self) -> int:
        """The number of splits between the root and a leaf."""
        return len(self.value).bit_length() - 1

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the cell that contains each point."""
        point_idx = np.arange(len(points))
        node = np.full(len(points), ROOT_CELL)
        for _ in range(self.depth):
            node = 2 * node + (points[point_idx, self.axis[node]] >= self.value[node])
        return node

    def within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return point indices and cell ids for every cell within a point's `radius`, a squared distance."""
        point_idx = np.arange(len(points))
        node = np.full(len(points), ROOT_CELL)
        axis_distances = np.zeros_like(points)
        for _ in range(self.depth):
            axis, value = self.axis[node], self.value[node]
            near_child = 2 * node + (points[point_idx, axis] >= value)
            far_distances = axis_distances.copy()
            far_distances[np.arange(len(point_idx)), axis] = np.square(
                points[point_idx, axis] - value
            )
            crosses_split = np.isfinite(value) & (
                sum(far_distances.T) <= radius[point_idx]
            )
            point_idx = np.concatenate([point_idx, point_idx[crosses_split]])
            node = np.concatenate([near_child, near_child[crosses_split] ^ 1])
            axis_distances = np.concatenate(
                [axis_distances, far_distances[crosses_split]]
            )
        return point_idx, node


class BroadcastKDTree:
    """A k-d tree broadcast once per executor, as plain arrays that deserialise without importing this module."""

    def __init__(self, spark: SparkSession, cuts: KDTree):
        self._arrays = spark.sparkContext.broadcast((cuts.axis, cuts.value))

    @property
    def value(self) -> KDTree:
        """The tree, accessible on the driver or inside a task."""
        return KDTree(*self._arrays.value)


@dataclass(frozen=True)
class SpatialPartitioner:
    """Partitions a feature space into the cells of a k-d tree."""

    features: tuple[str, ...]
    cuts: BroadcastKDTree
    depth: int

    @classmethod
    def of(
        cls, spark: SparkSession, features: Sequence[str], cuts: KDTree
    ) -> SpatialPartitioner:
        """Create a partitioner from an existing tree."""
        return cls(tuple(features), BroadcastKDTree(spark, cuts), cuts.depth)

    @classmethod
    def fit(
        cls, points: DataFrame, features: Sequence[str], n_points: int, cell_size: int
    ) -> SpatialPartitioner:
        """Split the space until each cell holds at most roughly `cell_size` points.

        Each pass splits every existing cell into up to 1,024 cells, using a bounded, hash-based sample
        of its points. The sample only determines the splits; every point is still assigned to a cell.
        """
        depth = min(MAX_DEPTH, max(math.ceil(n_points / cell_size) - 1, 0).bit_length())
        tree = KDTree(np.zeros(1, np.int16), np.full(1, np.inf))
        partitioner = cls.of(points.sparkSession, features, tree)
        while tree.depth < depth:
            next_depth = min(depth, tree.depth + LEVELS_PER_PASS)
            fraction = GUIDE_ROWS_PER_CELL * 2**next_depth / n_points
            sample_df = points.filter(
                f"abs(xxhash64({format_identifiers(features)}) / pow(2, 63)) < {fraction:e}"
            )
            new_splits = partitioner._further_cuts(
                sample_df.select(*features), next_depth - tree.depth
            )
            tree = KDTree.from_table(
                pa.concat_tables([tree.to_table(), new_splits]), next_depth
            )
            partitioner = cls.of(points.sparkSession, features, tree)
        return partitioner

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add a `cell` column with each row's cell id."""
        if self.depth == 0:
            return rows.selectExpr("*", f"{ROOT_CELL}L AS cell")
        tree, features = self.cuts, self.features

        def add_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "cell",
                    pa.array(tree.value.home(columns_to_matrix(batch, features))),
                )

        return rows.mapInArrow(
            add_cell, StructType([*rows.schema, StructField("cell", LongType())])
        )

    def _further_cuts(self, sample_df: DataFrame, levels: int) -> pa.Table:
        features = self.features

        def split_cell(rows: pa.Table) -> pa.Table:
            splits = list(
                _split_at_median(
                    columns_to_matrix(rows, features), rows["cell"][0].as_py(), levels
                )
            )
            schema = pa.schema(
                {"node": pa.int64(), "axis": pa.int64(), "value": pa.float64()}
            )
            return pa.Table.from_pylist(splits, schema)

        return (
            self.assign(sample_df)
            .groupBy("cell")
            .applyInArrow(split_cell, _CUTS_SCHEMA)
            .toArrow()
        )


@dataclass(frozen=True)
class CellBlocks:
    """Rows assigned to cells, split into blocks of bounded size by `cell` and `shard`.

    However skewed a cell is, each task gets one block and a replica of the cell's contents.
    """

    rows: DataFrame
    shards: DataFrame
    n_tasks: int

    @classmethod
    def split(
        cls, rows: DataFrame, keys: Sequence[str], block_size: int, n_cells: int = 1
    ) -> CellBlocks:
        """Split rows into blocks by their `cell` column, keeping rows with equal `keys` together.

        `rows` should be cheap to rescan. `n_cells` is the number of cells that each `cell` value represents.
        """
        n_shards = F.expr(f"ceil(count(*) / {block_size}) AS n_shards")
        shards = materialize(
            rows.groupBy("cell").agg(F.expr("count(*) AS n"), n_shards)
        )
        sharded_df = lookup_join(
            rows, shards.drop("n"), "cell", counts=shards
        ).selectExpr(
            "* EXCEPT (n_shards)",
            f"pmod(hash({format_identifiers(keys)}), n_shards) AS shard",
        )
        [n_blocks] = shards.selectExpr("coalesce(sum(n_shards), 0)").first()
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        blocks_per_task = math.ceil(BLOCKS_PER_TASK / n_cells)
        return cls(
            sharded_df,
            shards,
            n_cores * max(math.ceil(n_blocks / blocks_per_task / n_cores), 1),
        )

    def copies(self, cell_rows: DataFrame) -> DataFrame:
        """Replicate each cell's rows to every shard of that cell."""
        return cell_rows.join(self.shards.drop("n"), "cell").selectExpr(
            "* EXCEPT (n_shards)", "explode(sequence(0, n_shards - 1)) AS shard"
        )

    def meet(
        self,
        replicas: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup the blocks with `replicas` by `cell` and `shard`, and apply `func` to each cogroup."""
        index_sql = f"cell * {_UNEVEN_STRIDE} + shard"
        left, right = (
            group_round_robin(df, index_sql, self.n_tasks, "cell", "shard")
            for df in (self.rows, replicas)
        )
        return left.cogroup(right).applyInArrow(func, schema)


def group_round_robin(
    rows: DataFrame, index_sql: str, n_tasks: int, *keys: str
) -> GroupedData:
    """Group by `keys` and assign groups to tasks round-robin by `index_sql`, a numeric SQL expression of the keys.

    The groups are small in bytes but expensive to process, so adaptive query execution must not coalesce
    them into a few tasks. With few groups, hash partitioning would also leave cores idle.
    """
    assigned_df = rows.selectExpr("*", f"int(pmod({index_sql}, {n_tasks})) AS task")
    return assigned_df.repartitionById(n_tasks, "task").groupBy("task", *keys)


def _split_at_median(points: np.ndarray, node: int, levels: int) -> Iterator[dict]:
    """Recursively split along the widest axis, as close to the median as ties allow."""
    if levels == 0 or len(points) < GUIDE_ROWS_PER_CELL // 2:
        return
    sorted_coords = np.sort(points, axis=0)
    q1_idx = len(points) // 4
    axis = int(
        np.lexsort(
            [
                sorted_coords[-1] - sorted_coords[0],
                sorted_coords[-q1_idx] - sorted_coords[q1_idx],
            ]
        )[-1]
    )
    values, n_below = np.unique(sorted_coords[:, axis], return_index=True)
    if len(values) > 1:
        value = values[1 + np.argmin(np.abs(2 * n_below[1:] - len(points)))]
        yield {"node": node, "axis": axis, "value": value}
        is_below = points[:, axis] < value
        yield from _split_at_median(points[is_below], 2 * node, levels - 1)
        yield from _split_at_median(points[~is_below], 2 * node + 1, levels - 1)
