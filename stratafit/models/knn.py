"""Exact k-nearest neighbours classification by majority vote.

A training row votes if fewer than k rows are strictly closer, so all ties at the kth distance are included.
Distances are Euclidean over the unscaled features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stratafit.models.task import (
    TRIALS_SCHEMA,
    ClassificationTask,
    compute_confusion_counts,
)
from stratafit.operators.cells import list_column_to_matrix
from stratafit.operators.joins import lookup_join
from stratafit.operators.metrics import accuracy_kappa
from stratafit.operators.neighbours import (
    CELL_SIZE,
    NeighbourIndex,
    Neighbours,
    add_tied_weights,
)
from stratafit.storage.scratch import materialize

# Candidate values of k for tuning: the even numbers from 4 to 44.
K_GRID = tuple(range(4, 45, 2))

_INTEGER_BITS = {"tinyint": 7, "smallint": 15, "int": 31, "bigint": 63}


@dataclass(frozen=True)
class KnnModel:
    """A k-nearest neighbours classifier backed by an index of the training rows."""

    task: ClassificationTask
    index: NeighbourIndex
    k: int

    @classmethod
    def fit(
        cls,
        task: ClassificationTask,
        train_df: DataFrame,
        k: int,
        cell_size: int = CELL_SIZE,
    ) -> KnnModel:
        """Build the neighbour index from the training rows."""
        return cls(
            task,
            NeighbourIndex.build(
                task.weighted_points(train_df), task.features, cell_size
            ),
            k,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `prediction`, its vote count `n_votes`, `n_voters` and `radius`, the distance to the farthest voter."""
        features = self.task.features
        n_classes = len(self.task.classes)
        k = self.k

        def predict_block(
            queries: pa.Table, points: pa.Table, pairs: Neighbours
        ) -> pa.Table:
            weights = list_column_to_matrix(points["weights"])[:, 0]
            query_idx, votes, distance = _votes(
                pairs, points["class_no"].to_numpy(), weights, [k], n_classes
            )
            votes = votes[:, :, 0]
            radius = np.sqrt(distance[:, 0])
            return pa.table(
                {name: queries[name].take(query_idx) for name in features}
                | {
                    "winner": votes.argmax(0),
                    "n_voters": votes.sum(0),
                    "n_votes": votes.max(0),
                    "radius": radius,
                }
            )

        schema = f"{self.task.feature_schema}, winner bigint, n_voters bigint, n_votes bigint, radius double"
        votes_df = self.index.search(
            self.task.distinct_queries(df), k, predict_block, schema, add_tied_weights
        )
        predictions_df = votes_df.selectExpr(
            "* EXCEPT (winner)", f"{self.task.class_name('winner')} AS prediction"
        )
        return lookup_join(df, materialize(predictions_df), features).fillna(
            0, ["n_voters", "n_votes"]
        )


def out_of_bag_scores(
    task: ClassificationTask,
    points_df: DataFrame,
    k_values: Sequence[int] = K_GRID,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Compute out-of-bag `accuracy` and `kappa` per `resample` and `k` from bootstrap-resampled points.

    All resamples and values of k share one neighbour search, since they differ only in how much of
    the sorted neighbour list they use. `points_df` is read several times, so materialize it first.
    """
    n_classes = len(task.classes)

    def evaluate_block(
        queries: pa.Table, points: pa.Table, pairs: Neighbours
    ) -> pa.Table:
        classes = points["class_no"].to_numpy()
        weights = list_column_to_matrix(points["weights"]).T.copy()
        actual = queries["class_no"].to_numpy()
        out_of_bag = list_column_to_matrix(queries["out_of_bag"]).T.copy()
        confusion_tables = []
        for resample, (bag_weights, oob_counts) in enumerate(zip(weights, out_of_bag)):
            is_eligible = (oob_counts > 0)[pairs.query] & (bag_weights > 0)[pairs.point]
            pair_idx = np.flatnonzero(is_eligible)
            query_idx, votes, _ = _votes(
                Neighbours(*(field[pair_idx] for field in pairs)),
                classes,
                bag_weights,
                k_values,
                n_classes,
            )
            confusion_tables.append(
                compute_confusion_counts(
                    resample,
                    k_values,
                    votes.argmax(axis=0),
                    actual[query_idx],
                    oob_counts[query_idx],
                    n_classes,
                )
            )
        return pa.concat_tables(confusion_tables)

    points_df = _downcast_counts(points_df, ["weights", "out_of_bag"])
    index = NeighbourIndex.of_stored(
        points_df.drop("out_of_bag"), task.features, cell_size
    )
    counts_df = index.search(
        points_df.drop("weights"),
        max(k_values),
        evaluate_block,
        TRIALS_SCHEMA,
        add_tied_weights,
    )
    return accuracy_kappa(
        task.trial_pairs(counts_df, "k"), task.classes, ["resample", "k"]
    )


def _downcast_counts(points_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast count arrays to the smallest integer type that fits, since each point is replicated to many blocks."""
    [max_count] = points_df.selectExpr(
        f"coalesce(max(array_max(concat({', '.join(columns)}))), 0)"
    ).first()
    int_type = next(name for name, bits in _INTEGER_BITS.items() if max_count < 2**bits)
    return points_df.withColumns(
        {name: points_df[name].cast(f"array<{int_type}>") for name in columns}
    )


def _votes(
    pairs: Neighbours,
    classes: np.ndarray,
    weights: np.ndarray,
    k_values: Sequence[int],
    n_classes: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices in `pairs`, vote counts by (class, query, k) and distances to the farthest voters.

    Each count is the difference of two prefix sums over all pairs.
    """
    is_new_query = np.diff(pairs.query, prepend=-1, append=-1) != 0
    is_new_distance = is_new_query.copy()
    is_new_distance[1:-1] |= pairs.distance[1:] != pairs.distance[:-1]
    query_bounds = np.flatnonzero(is_new_query)
    distance_bounds = np.flatnonzero(is_new_distance)
    start = query_bounds[:-1, None]
    limit = query_bounds[1:, None]

    cum_votes = np.zeros((n_classes, len(pairs.point) + 1), np.int64)
    cum_votes[classes[pairs.point], np.arange(1, len(pairs.point) + 1)] = weights[
        pairs.point
    ]
    cum_votes = cum_votes.cumsum(axis=1)
    cum_total = cum_votes.sum(axis=0)
    kth_position = np.minimum(
        np.searchsorted(cum_total, cum_total[start] + np.asarray(k_values)), limit
    )
    end = distance_bounds[np.searchsorted(distance_bounds, kth_position)]
    return (
        pairs.query[start[:, 0]],
        cum_votes[:, end] - cum_votes[:, start],
        pairs.distance[end - 1],
    )
