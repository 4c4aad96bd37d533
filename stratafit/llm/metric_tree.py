"""Exact top-k maximum inner product search using best-first traversal of M-trees.

Vectors are partitioned into regions by nearest centroid, then by id into shards of bounded size.
Each shard is one M-tree, stored as a DataFrame of page entries. A query first probes one shard of
its most promising region. The kth score from that probe and the regions' covering radii determine
which other shards must be searched. Only each shard's top k are merged into the final ranking.

The inner product is not a metric, so each tree adds one coordinate to map its vectors onto a sphere of
radius R. Their squared distance from a query q is then |q|^2 + R^2 - 2 * score.
See Ciaccia, Patella and Zezula, "M-tree: An Efficient Access Method for Similarity Search in Metric Spaces" (1997).
"""

from __future__ import annotations

import math
import sys
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import IntegralType

from stratafit.functions.arrays import counts_to_offsets
from stratafit.llm.arrays import to_padded_matrix
from stratafit.llm.regions import (
    LOCATION_SCHEMA,
    ROUNDING_MARGIN,
    Regions,
    choose_centres,
    distances,
    locate,
    partition,
)
from stratafit.llm.texts import make_blockwise_udf, with_struct_fields
from stratafit.operators.cells import group_round_robin
from stratafit.operators.joins import lookup_join
from stratafit.session import get_shuffle_parallelism
from stratafit.storage.scratch import coalesce_side_table, materialize, materialized

PAGE_SIZE = 128
SHARD_SIZE = 16_384
# A shard is replicated for each of its query blocks. With equal sizes, this at most doubles the shuffle.
QUERIES_PER_BLOCK = SHARD_SIZE
# Queries traverse a tree in batches of this size, so those reading the same page share one matrix multiplication.
QUERIES_PER_WALK = 2048
# Inner products of integer vectors are exact in float64 as long as their squared norms sum to less than this.
EXACT_IN_DOUBLES = 2.0**52

_VISIT = np.dtype(
    [
        ("query", np.int64),
        ("page", np.int64),
        ("bound", np.float64),
        ("distance", np.float64),
    ]
)
_HITS = pa.struct(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "rough": pa.float64(),
        "whole": pa.int64(),
        "digits": pa.binary(),
    }
)


@dataclass(frozen=True)
class MetricTreeIndex:
    """Sharded M-tree index, with regions for routing queries to shards. With `is_whole`, scores are exact integers.

    Rows with a null id, a null vector, or a null or non-finite component are excluded from both indexing
    and querying. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the smallest
    vector. Other columns are ignored, and an empty index returns no results.
    """

    entries: DataFrame
    regions: Regions
    is_whole: bool

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        whole_numbers: bool = False,
        page_size: int = PAGE_SIZE,
        shard_size: int = SHARD_SIZE,
    ) -> MetricTreeIndex:
        """Build an index over all valid rows, with at most `page_size` entries per page.

        Set `whole_numbers` if vectors and queries hold integer values in a non-integral type, which allows
        values outside the range of a long.
        """
        if page_size < 2:
            raise ValueError("A page must hold at least two entries.")
        spark = vectors.sparkSession
        valid_df = _select_valid_vectors(vectors, id_col, vector_col)
        centroids = choose_centres(valid_df, vectors.count(), shard_size)
        locate_udf = make_blockwise_udf(
            spark, partial(locate, centroids), LOCATION_SCHEMA
        )
        with materialized(
            coalesce_side_table(with_struct_fields(valid_df, locate_udf("vector")))
        ) as assigned:
            regions = Regions.measure(centroids, assigned, shard_size)
            sharded = assigned.select(
                regions.shard_for(F.col("region"), F.col("id")).alias("shard"),
                "id",
                "vector",
            )
            schema = f"{sharded.schema.toDDL()}, page long, child long, radius double, parent_distance double"
            shards = group_round_robin(
                sharded, "shard", get_shuffle_parallelism(spark), "shard"
            )
            entries = materialize(
                shards.applyInArrow(
                    lambda shard: bulk_load(shard.drop("task"), page_size), schema
                )
            )
        return cls(entries, regions, whole_numbers or _is_integral(vectors, vector_col))

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        skip_own: bool = True,
    ) -> DataFrame:
        """Return up to k highest-scoring matches per query as `query_id`, `rank`, `vec_id`, `score`.

        Ties are broken by ascending id. `skip_own` excludes the row with the same id as the query. An
        integer score that overflows a long is ranked exactly but returned as null.
        """
        is_whole = self.is_whole and (
            _is_integral(queries, vector_col)
            or not _is_integral(self.entries, "vector")
        )
        probe = partial(self._visit, partial(_search_shard, k, skip_own, is_whole))
        query_df = _select_valid_vectors(queries, id_col, vector_col).where(
            F.lit(bool(self.regions.shards[-1]))
        )
        best_region_udf = make_blockwise_udf(
            queries.sparkSession, self.regions.most_promising, "long"
        )
        query_df = query_df.withColumn("region", best_region_udf("vector"))
        home_shard = self.regions.shard_for(F.col("region"), F.col("id"))
        query_df = materialize(
            coalesce_side_table(
                query_df.select("id", "vector", home_shard.alias("home"))
            )
        )
        home_hits = materialize(
            probe(
                query_df.selectExpr(
                    "id", "vector", "double('-inf') AS floor", "home AS shard"
                )
            )
        )

        kth = home_hits.groupBy(F.col("query_id").alias("id")).agg(
            F.expr(f"if(count(*) = {k}, min(rough), NULL) floor")
        )
        candidate_regions_udf = F.arrow_udf(
            self.regions.within_reach, "array<long>"
        ).asNondeterministic()
        bounded = query_df.join(kth, "id", "left").fillna(-math.inf, ["floor"])
        routed = bounded.withColumn(
            "region", F.explode(candidate_regions_udf("vector", "floor"))
        )
        routed = routed.withColumn(
            "shard", F.explode(self.regions.shards_of(F.col("region")))
        ).where("shard <> home")
        hits = home_hits.union(
            probe(
                materialize(
                    coalesce_side_table(routed.select("id", "vector", "floor", "shard"))
                )
            )
        )

        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(
                F.desc("rough"), F.desc("digits"), "vec_id"
            )
        )
        score = F.col("whole" if is_whole else "rough").alias("score")
        return hits.select("query_id", rank.alias("rank"), "vec_id", score).where(
            F.col("rank") <= k
        )

    def _visit(
        self, search: Callable[[pa.Table, pa.Table], pa.Table], queries: DataFrame
    ) -> DataFrame:
        """Cogroup each queried shard with each of its query blocks and apply `search`."""
        counts = queries.groupBy("shard").agg(F.count("*").alias("n"))
        counts = materialize(
            coalesce_side_table(
                counts.selectExpr("*", f"ceil(n / {QUERIES_PER_BLOCK}) AS n_blocks")
            )
        )
        blocks = lookup_join(queries, counts, "shard", "inner", counts)
        blocks = blocks.selectExpr(
            *queries.columns, "pmod(hash(id), n_blocks) AS block"
        )
        trees = lookup_join(self.entries, counts, "shard", "inner")
        trees = trees.selectExpr(
            *self.entries.columns, "explode(sequence(0, n_blocks - 1)) AS block"
        )
        n_tasks = get_shuffle_parallelism(queries.sparkSession)
        left, right = (
            group_round_robin(df, "shard + block", n_tasks, "shard", "block")
            for df in (trees, blocks)
        )
        return left.cogroup(right).applyInArrow(
            lambda entries, block: search(entries, block), from_arrow_type(_HITS)
        )


def bulk_load(rows: pa.Table, page_size: int) -> pa.Table:
    """Build one M-tree and return its entries. Page 0 is the root, and leaf entries have a child page of -1.

    A routing entry copies the vector closest to its subtree's centroid, and its radius covers that subtree.
    Every entry stores the distance to its parent routing entry.
    """
    points = to_padded_matrix(rows["vector"]).astype(np.float64)
    sq_norms = (points**2).sum(axis=1)
    points = np.column_stack([points, np.sqrt(sq_norms.max() - sq_norms)])
    entries = []
    pending = deque([(0, np.arange(len(points)), None)])
    n_pages = 1
    while pending:
        page, members, parent = pending.popleft()
        if len(members) <= page_size:
            indices, children, radii = (
                members,
                [-1] * len(members),
                [0.0] * len(members),
            )
        else:
            subtree_capacity = page_size
            while subtree_capacity * page_size < len(members):
                subtree_capacity *= page_size
            parts = partition(
                points, members, math.ceil(len(members) / subtree_capacity)
            )
            indices = [
                part[distances(points[part], points[part].mean(axis=0)).argmin()]
                for part in parts
            ]
            radii = [
                distances(points[part], points[pivot]).max()
                for part, pivot in zip(parts, indices)
            ]
            children = range(n_pages, n_pages + len(parts))
            n_pages += len(parts)
            pending.extend(zip(children, parts, indices))
        parent_distances = (
            np.zeros(len(indices))
            if parent is None
            else distances(points[indices], points[parent])
        )
        entries += zip(
            indices, [page] * len(indices), children, radii, parent_distances
        )
    indices, *columns = map(np.array, zip(*entries))
    names = [*rows.column_names, "page", "child", "radius", "parent_distance"]
    return pa.table([*rows.take(indices).columns, *columns], names)


class MetricTree:
    """In-memory M-tree for one shard. `n_computed` counts the inner products evaluated across searches."""

    def __init__(self, entries: pa.Table, is_whole: bool = False):
        entries = entries.sort_by([("page", "ascending"), ("id", "ascending")])
        self._stored = to_padded_matrix(entries["vector"])
        self._is_whole = is_whole
        self._vectors = self._stored.astype(np.float64, copy=False)
        self._ids, self._children, self._radii, self._to_parent = (
            entries[name].to_numpy()
            for name in ("id", "child", "radius", "parent_distance")
        )
        self._pages = counts_to_offsets(np.bincount(entries["page"].to_numpy()))
        self._squares = (self._vectors**2).sum(axis=1)
        self._sphere = float(self._squares.max())
        self.n_computed = 0

    def top(
        self,
        queries: np.ndarray,
        k: int,
        skip_ids: np.ndarray | None = None,
        cutoffs: np.ndarray | float = -math.inf,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query index, id, score) for each query's top k at or above its score cutoff, allowing for rounding.

        Each query reads pages in ascending order of lower bound until none can improve its results. It starts
        with one page per iteration and doubles that after each iteration that reads a leaf, to limit iterations.
        """
        n_dims = self._vectors.shape[1]
        queries = np.pad(
            queries[:, :n_dims], ((0, 0), (0, max(n_dims - queries.shape[1], 0)))
        )
        sq_norms = (queries.astype(np.float64) ** 2).sum(axis=1)
        offsets = sq_norms + self._sphere
        may_round = self._is_whole and not (offsets < EXACT_IN_DOUBLES).all()
        top_k = _TopKBuffer(
            np.broadcast_to(cutoffs, len(queries)),
            k,
            skip_ids,
            object if may_round else np.float64,
        )
        queue, n_pages = np.zeros(len(queries), _VISIT), 1
        queue["query"] = np.arange(len(queries))
        while len(queue):
            # A bound that overflowed to NaN compares false, so its page is never pruned.
            search_radii = top_k.reach(offsets)
            queue = queue[~(queue["bound"] > search_radii[queue["query"]])]
            is_next = (
                np.arange(len(queue)) - queue["query"].searchsorted(queue["query"])
                < n_pages
            )
            batch, pending = queue[is_next], [queue[~is_next]]
            batch = batch[batch["page"].argsort(kind="stable")]
            pages, starts = np.unique(batch["page"], return_index=True)
            for page, visits in zip(pages, np.split(batch, starts[1:])):
                query_idx, entries = self._not_ruled_out(page, visits, search_radii)
                scores = (
                    queries[query_idx].astype(np.float64, copy=False)
                    @ self._vectors[entries].T
                )
                self.n_computed += scores.size
                if self._children[self._pages[page]] >= 0:
                    pending.append(
                        self._visits_below(
                            query_idx, entries, offsets[query_idx, None] - 2 * scores
                        )
                    )
                    continue
                if may_round:
                    scores = self._exactly(
                        scores, queries[query_idx], sq_norms[query_idx], entries
                    )
                top_k.offer(query_idx, self._ids[entries], scores)
            queue = np.concatenate(pending)
            if len(pending) > 1:
                queue = queue[np.lexsort((queue["bound"], queue["query"]))]
            if (self._children[self._pages[pages]] < 0).any():
                n_pages *= 2
        return top_k.found()

    def _not_ruled_out(
        self, page: int, visits: np.ndarray, search_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and entry indices left after triangle inequality pruning, using only stored distances."""
        entries = np.arange(self._pages[page], self._pages[page + 1])
        lower_bounds = (
            np.abs(self._to_parent[entries] - visits["distance"][:, None])
            - self._radii[entries]
        )
        is_pruned = lower_bounds > search_radii[visits["query"], None]
        return visits["query"][~is_pruned.all(axis=1)], entries[~is_pruned.all(axis=0)]

    def _visits_below(
        self, query_idx: np.ndarray, entries: np.ndarray, squared_distances: np.ndarray
    ) -> np.ndarray:
        visits = np.zeros(squared_distances.shape, _VISIT)
        visits["query"], visits["page"] = query_idx[:, None], self._children[entries]
        visits["distance"] = np.sqrt(np.maximum(squared_distances, 0))
        visits["bound"] = visits["distance"] - self._radii[entries]
        return visits.ravel()

    def _exactly(
        self,
        scores: np.ndarray,
        queries: np.ndarray,
        sq_norms: np.ndarray,
        entries: np.ndarray,
    ) -> np.ndarray:
        """Recompute scores with Python integers where a large query or entry norm could cause float64 rounding."""
        scores = scores.astype(object)
        vectors = self._stored[entries]
        row_mask, col_mask = (
            ~(values < EXACT_IN_DOUBLES / 2)
            for values in (sq_norms, self._squares[entries])
        )
        if row_mask.any() or col_mask.any():
            queries = _to_integers(queries)
            vectors = _to_integers(vectors)
            scores[row_mask], scores[:, col_mask] = (
                queries[row_mask] @ vectors.T,
                queries @ vectors[col_mask].T,
            )
        return scores


class _TopKBuffer:
    """Running top-k scores and ids per query. Empty slots hold a sentinel just below the query's score cutoff."""

    def __init__(
        self, cutoffs: np.ndarray, k: int, skip_ids: np.ndarray | None, dtype: type
    ):
        self._vacant = np.nextafter(cutoffs, -math.inf)[:, None]
        self._own_ids = skip_ids
        self._scores = self._vacant.repeat(k, axis=1).astype(dtype)
        self._ids = np.zeros((len(cutoffs), k), np.int64)

    def reach(self, offsets: np.ndarray) -> np.ndarray:
        """Return each query's search radius: the maximum distance at which a vector could enter its top k."""
        kth = (
            self._scores[:, -1]
            .clip(-sys.float_info.max / 4, sys.float_info.max / 4)
            .astype(np.float64)
        )
        search_radii = np.sqrt(
            np.maximum(offsets - 2 * kth, 0)
        ) + ROUNDING_MARGIN * np.sqrt(offsets)
        return np.where(offsets < sys.float_info.max / 4, search_radii, math.inf)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge a query-by-id score matrix into the buffer. The query indices must be distinct."""
        kth_scores = self._scores[query_idx, -1:]
        kth_ids = self._ids[query_idx, -1:]
        qualifies = (scores > kth_scores) | (scores == kth_scores) & (ids < kth_ids)
        if self._own_ids is not None:
            qualifies &= ids != self._own_ids[query_idx, None]
        changed = qualifies.any(axis=1)
        query_idx = query_idx[changed]
        scores = np.where(qualifies[changed], scores[changed], -math.inf)
        ids = np.hstack([self._ids[query_idx], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self._scores[query_idx], scores])
        row = np.arange(len(query_idx))[:, None]
        order = ids.argsort(axis=1, kind="stable")
        order = order[
            row,
            (-scores[row, order]).argsort(axis=1, kind="stable")[
                :, : self._ids.shape[1]
            ],
        ]
        self._scores[query_idx], self._ids[query_idx] = (
            scores[row, order],
            ids[row, order],
        )

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query index, id, score) for the filled slots, ordered by query and rank."""
        is_filled = self._scores > self._vacant
        return is_filled.nonzero()[0], self._ids[is_filled], self._scores[is_filled]


def _search_shard(
    k: int, skip_own: bool, is_whole: bool, entries: pa.Table, block: pa.Table
) -> pa.Table:
    hits = []
    if len(entries) and k > 0:
        tree = MetricTree(entries, is_whole)
        for batch in block.combine_chunks().to_batches(QUERIES_PER_WALK):
            ids = batch["id"].to_numpy()
            cutoffs = batch["floor"].to_numpy()
            query_idx, vec_ids, scores = tree.top(
                to_padded_matrix(batch["vector"]), k, ids if skip_own else None, cutoffs
            )
            for query_id, vec_id, score in zip(
                ids[query_idx].tolist(), vec_ids.tolist(), scores.tolist()
            ):
                hits.append(
                    (
                        query_id,
                        vec_id,
                        *(
                            _score_sort_key(int(score))
                            if is_whole
                            else (score, None, None)
                        ),
                    )
                )
    return pa.Table.from_struct_array(pa.array(hits, _HITS))


def _to_integers(values: np.ndarray) -> np.ndarray:
    return np.frompyfunc(int, 1, 1)(values)


def _score_sort_key(score: int) -> tuple[float, int | None, bytes | None]:
    """Return the nearest double, the long value (None on overflow), and bytes that break ties between equal doubles."""
    approx = float(max(min(score, sys.float_info.max), -sys.float_info.max))
    n_bytes = 2 * sys.float_info.max_exp // 8 + 8
    tiebreaker = (
        score.to_bytes(n_bytes, signed=True)
        if abs(approx) >= EXACT_IN_DOUBLES
        else None
    )
    return approx, score if -(2**63) <= score < 2**63 else None, tiebreaker


def _is_integral(rows: DataFrame, vector_col: str) -> bool:
    return isinstance(rows.schema[vector_col].dataType.elementType, IntegralType)


def _select_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = F.col(vector_col).cast(
        "array<long>" if _is_integral(rows, vector_col) else "array<double>"
    )
    projected_df = rows.select(
        F.col(id_col).cast("long").alias("id"), vector.alias("vector")
    )
    valid_df = projected_df.where(
        "id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('inf'))"
    )
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))
