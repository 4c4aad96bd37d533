"""Connected components of matching members within groups of any size, without materialising all pairs.

Each group is split into blocks, and a task compares the members of a tile: a single block or a pair of
blocks. It skips pairs that are already connected and returns a spanning forest with at most one edge per member.

The first pass searches each block independently, with a few members replicated across blocks as bridges.
This connects a very large group of similar members in linear time. The second pass compares only the
members outside a group's largest component against all of the group's blocks, so no match is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafit.functions.arrays import concat_ranges
from stratafit.llm.components import connected_components
from stratafit.operators.joins import lookup_join
from stratafit.session import get_shuffle_parallelism
from stratafit.storage.scratch import coalesce_side_table, materialize, materialized

PAIRS_PER_STEP = 2**16
MEMBERS_PER_BRIDGE = 8

Pairs = tuple[np.ndarray, np.ndarray]
PairFilter = Callable[[np.ndarray, np.ndarray], Pairs]
# A matcher takes a batch of members and returns a function that filters pairs of row indices to those that match.
Matcher = Callable[[pa.RecordBatch], PairFilter]


def connect_within_groups(members: DataFrame, matcher: Matcher) -> DataFrame:
    """Return the connected components (`node`, `component`) formed by matching members within each group.

    `members` has the columns `group`, `node`, `load` (the fraction of a block's capacity that the member
    uses), `lot` (a hash that assigns it to a block) and any columns the matcher reads.
    """
    payload_cols = [
        name for name in members.columns if name not in ("group", "node", "load", "lot")
    ]
    with materialized(coalesce_side_table(members)) as stored_members:
        group_sizes = stored_members.groupBy("group").agg(
            F.expr("ceil(sum(load)) AS n_blocks")
        )
        large_groups = materialize(
            coalesce_side_table(group_sizes.filter("n_blocks > 1"))
        )
        components = connected_components(
            _find_edges(
                _build_block_tiles(lookup_join(stored_members, large_groups, "group")),
                payload_cols,
                matcher,
            )
        )
        if large_groups.isEmpty():
            return components
        with_components = lookup_join(
            lookup_join(stored_members, large_groups, "group", "inner"),
            components,
            "node",
        )
        with materialized(
            coalesce_side_table(
                with_components.withColumn("node", F.coalesce("component", "node"))
            )
        ) as contracted:
            return connected_components(
                components.union(
                    _find_edges(
                        _build_unmatched_tiles(contracted), payload_cols, matcher
                    )
                )
            )


def _build_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block. A group's blocks form a binary tree, and bridge members are replicated to the parent block."""
    assigned = members.selectExpr("*", "pmod(lot, coalesce(n_blocks, 1)) AS block")
    is_bridge = f"block > 0 AND pmod(xxhash64(lot), {MEMBERS_PER_BRIDGE}) = 0"
    replicated = assigned.selectExpr(
        "*",
        f"explode(if({is_bridge}, array(block, (block - 1) DIV 2), array(block))) AS visit",
    )
    return replicated.selectExpr("*", "xxhash64(group, visit) AS tile", "0 AS side")


def _build_unmatched_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each block of members outside the largest component with every block of the group.

    `node` holds the component id from the first pass.
    """
    component_sizes = members.groupBy("group", "n_blocks", "node").agg(
        F.expr("count(*) AS n")
    )
    block_counts = component_sizes.groupBy("group").agg(
        F.expr("max_by(node, struct(n, node)) AS core"),
        F.expr("ceil(max(n_blocks) * ((sum(n) - max(n)) / sum(n))) AS stray_blocks"),
        F.expr("ceil(max(n_blocks) * (max(n) / sum(n))) AS core_blocks"),
    )
    replicated = lookup_join(
        members,
        materialize(coalesce_side_table(block_counts.filter("stray_blocks > 0"))),
        "group",
        "inner",
    ).selectExpr(
        "*",
        "if(node = core, stray_blocks + pmod(lot, core_blocks), pmod(lot, stray_blocks)) AS block",
        "explode(sequence(0, stray_blocks + if(node = core, 0, core_blocks) - 1)) AS other",
    )
    return replicated.selectExpr(
        "*",
        "xxhash64(group, least(block, other), greatest(block, other)) AS tile",
        "int(sign(block - other)) AS side",
    )


def _find_edges(
    tiles: DataFrame, payload_cols: list[str], matcher: Matcher
) -> DataFrame:
    def find_partition_edges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            yield _spanning_forest(batch, matcher)

    partitioned = tiles.select(
        "tile", "lot", "side", "node", *payload_cols
    ).repartition(get_shuffle_parallelism(tiles.sparkSession), "tile")
    # Sort deterministically so that a retried task returns the same edges that downstream tasks have already fetched.
    return partitioned.sortWithinPartitions("tile", "lot").mapInArrow(
        find_partition_edges, "node long, parent long"
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by tile so that no tile spans multiple batches."""
    remainder: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*remainder, batch])
        tiles = combined["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        if last_tile_start:
            yield combined.slice(0, last_tile_start)
        remainder = [combined.slice(last_tile_start)]
    yield from remainder


def _spanning_forest(batch: pa.RecordBatch, matcher: Matcher) -> pa.RecordBatch:
    """Build a spanning forest for all tiles at once, comparing rows within each tile at increasing offsets."""
    tiles = batch["tile"].to_numpy()
    sides = batch["side"].to_numpy()
    filter_matches = matcher(batch)
    nodes, node_indices = np.unique(batch["node"].to_numpy(), return_inverse=True)
    roots = np.arange(len(nodes))
    n_following = np.searchsorted(tiles, tiles, "right") - np.arange(len(tiles)) - 1
    offset = 1
    while len(active := np.flatnonzero(n_following >= offset)):
        window_size = max(1, min(offset, PAIRS_PER_STEP // len(active)))
        counts = np.minimum(n_following[active] - offset + 1, window_size)
        left = np.repeat(active, counts)
        right = concat_ranges(counts, active + offset)
        is_candidate = (sides[left] == -sides[right]) & (
            roots[node_indices[left]] != roots[node_indices[right]]
        )
        left, right = filter_matches(left[is_candidate], right[is_candidate])
        roots = _union_components(roots, node_indices[left], node_indices[right])
        offset += window_size
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes[non_roots], "parent": nodes[roots[non_roots]]}
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while not np.array_equal(left_roots := roots[left], right_roots := roots[right]):
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
