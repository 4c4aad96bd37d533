"""Test that the neighbour search replicates each point to few partitions, and at most once to each."""

from __future__ import annotations

import numpy as np
import pytest

from stratafit.models import knn
from stratafit.models.task import ClassificationTask
from stratafit.operators import distances, neighbours
from stratafit.session import create_local_dataframe
from stratafit.storage.scratch import materialize
from tests import brute_force
from tests.support import assert_same_rows, shuffled_bytes

TASK = ClassificationTask(("v", "w", "x", "y", "z"), "label", ("a", "b", "c"))


def make_point_cloud(spark, n_points, seed):
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(n_points, 5))
    labels = rng.integers(0, 3, n_points)
    rows = [(i, *point, TASK.classes[labels[i]]) for i, point in enumerate(points)]
    return (
        create_local_dataframe(
            spark, rows, f"id long, {TASK.feature_schema}, label string"
        ),
        points,
        labels,
    )


def test_tuning_does_not_replicate_points_to_all_adjacent_cells(spark):
    df = make_point_cloud(spark, 8000, 0)[0].selectExpr(
        "*", "transform(sequence(1, 3), i -> pmod(hash(id, i), 3)) AS weights"
    )
    points_df = materialize(TASK.resampled_points(df, 3))
    with shuffled_bytes(spark) as shuffle_sizes:
        assert (
            materialize(
                knn.out_of_bag_scores(TASK, points_df, [4, 20], cell_size=64)
            ).count()
            == 6
        )
    assert sum(shuffle_sizes) < 8000 * 2000


@pytest.mark.parametrize("k", [1, 30])
def test_finds_all_neighbours_in_large_blocks_with_ties_and_outliers(k):
    rng = np.random.default_rng(k)
    points = rng.normal(size=(6000, 3)) * 3
    queries = rng.normal(size=(500, 3)) * 3
    for coords in (points, queries):
        coords[::2], coords[1:9:2] = coords[::2].round(), coords[1:9:2] * 1e7
    weights = rng.poisson(1, (6000, 4))
    squared_radii, counts = distances.find_radius_and_counts(
        queries, points, weights, k
    )
    pairs = distances.find_sorted_pairs(queries, points, squared_radii)
    for query_id, query in enumerate(queries):
        exact_distances = brute_force.squared_distances(query, points)
        query_mask = pairs.query == query_id
        neighbour_ids = np.flatnonzero(exact_distances <= squared_radii[query_id])
        assert weights[neighbour_ids].sum(axis=0).min() >= k and counts[
            query_id
        ] >= len(neighbour_ids)
        assert sorted(pairs.point[query_mask][: len(neighbour_ids)]) == list(
            neighbour_ids
        )
        assert (
            pairs.distance[query_mask][: len(neighbour_ids)]
            == np.sort(exact_distances[neighbour_ids])
        ).all()


def test_votes_are_not_duplicated_across_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VISITORS_PER_BLOCK", 20)
    (train_df, points, labels), (test_df, queries, _) = make_point_cloud(
        spark, 2000, 1
    ), make_point_cloud(spark, 400, 2)
    expected = []
    for query_id, query in enumerate(queries):
        [(votes, radius)] = brute_force.knn_votes(
            query, points, labels, np.ones(len(points)), [10]
        )
        expected.append(
            (query_id, TASK.classes[votes.argmax()], int(votes.sum()), radius)
        )
    scored_df = knn.KnnModel.fit(TASK, train_df, 10, cell_size=64).transform(test_df)
    assert_same_rows(
        scored_df.select("id", "prediction", "n_voters", "radius"), expected
    )


def test_classification_does_not_replicate_points_to_all_adjacent_cells(spark):
    model = knn.KnnModel.fit(
        TASK, make_point_cloud(spark, 8000, 3)[0], 20, cell_size=64
    )
    with shuffled_bytes(spark) as shuffle_sizes:
        assert (
            model.transform(make_point_cloud(spark, 2000, 4)[0])
            .filter("n_voters = 20")
            .count()
            == 2000
        )
    assert sum(shuffle_sizes) < 8000 * 1100
