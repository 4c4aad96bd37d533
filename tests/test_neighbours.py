"""Test the partitioned nearest-neighbour search against a brute-force reference."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from stratafit.models import knn
from stratafit.models.task import ClassificationTask
from stratafit.operators import cells as cells_module
from stratafit.operators.cells import SpatialPartitioner
from stratafit.operators.metrics import tuning_curve
from stratafit.operators.neighbours import add_tied_weights, knn_join
from stratafit.plans.patients.classifiers import (
    APPROXIMATE_VISIT_SHARE,
    approx_nearest_patients,
    classify_knn,
    knn_tuning_curve,
)
from stratafit.plans.patients.preparation import (
    DIAGNOSES,
    DIAGNOSIS_TASK,
    read_patient_sets,
)
from stratafit.session import create_local_dataframe
from stratafit.sources.tables import MEASUREMENTS
from tests import brute_force
from tests.support import assert_same_rows, sample_dir

TASK = ClassificationTask(("x", "y", "z"), "label", ("a", "b", "c"))
SCHEMA = "id long, x double, y double, z double, label string"


def make_edge_case_points(n_points, seed):
    """Generate labelled points: Gaussian samples, grid points with tied distances, duplicates and a few outliers."""
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(n_points, 3)) * [3, 1, 5]
    points[::3] = points[::3].round()
    points[1::3] = [1, 0, -1]
    points[2:12:3] *= 1e7
    return points, rng.integers(0, 3, n_points)


def table(spark, points, labels):
    return create_local_dataframe(
        spark,
        [(i, *point, TASK.classes[labels[i]]) for i, point in enumerate(points)],
        SCHEMA,
    )


def test_cells_stay_balanced_over_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(cells_module, "LEVELS_PER_PASS", 2)
    points_df = spark.range(20_000).selectExpr(
        "exp(randn(1) * 3) AS x", "if(id % 3 = 0, 0, randn(2)) AS y"
    )
    partitioner = SpatialPartitioner.fit(points_df, ["x", "y"], 20_000, cell_size=700)
    cell_sizes = [
        n for _, n in partitioner.assign(points_df).groupBy("cell").count().collect()
    ]
    assert (len(cell_sizes), sum(cell_sizes)) == (32, 20_000)
    assert max(cell_sizes) < 1400


@pytest.mark.parametrize("k", [1, 20, 150])
def test_votes_are_exact_across_many_small_cells(spark, k):
    (train, labels), (queries, _) = make_edge_case_points(
        1500, seed=0
    ), make_edge_case_points(600, seed=1)
    queries[300:] = np.random.default_rng(2).normal(0.3, 0.01, (300, 3))
    model = knn.KnnModel.fit(TASK, table(spark, train, labels), k, cell_size=64)
    assert model.index.cells.depth >= 4

    expected = []
    for i, query in enumerate(queries):
        [(votes, radius)] = brute_force.knn_votes(
            query, train, labels, np.ones(len(train)), [k]
        )
        expected.append(
            (
                i,
                TASK.classes[votes.argmax()],
                int(votes.sum()),
                int(votes.max()),
                radius,
            )
        )
    scored_df = model.transform(table(spark, queries, labels))
    assert_same_rows(
        scored_df.select("id", "prediction", "n_voters", "n_votes", "radius"), expected
    )


def test_votes_include_all_neighbours_tied_at_kth_distance(spark):
    train_df = table(spark, [(1, 0, 0), (2, 0, 0), (-2, 0, 0)], [0, 1, 1])
    scored_df = knn.KnnModel.fit(TASK, train_df, 2).transform(
        table(spark, [(0, 0, 0), (None, 0, 0)], [0, 0])
    )
    assert_same_rows(
        scored_df.select("prediction", "n_voters", "radius"),
        [("b", 3, 2.0), (None, 0, None)],
    )


def test_empty_training_set_returns_null_prediction(spark):
    scored_df = knn.KnnModel.fit(TASK, table(spark, [], []), 2).transform(
        table(spark, [(0, 0, 0)], [0])
    )
    assert_same_rows(
        scored_df.select("prediction", "n_voters", "n_votes", "radius"),
        [(None, 0, 0, None)],
    )


def test_out_of_bag_scores_are_exact_across_many_small_cells(spark):
    (train, labels), k_grid = make_edge_case_points(1200, seed=3), [1, 4, 15]
    resamples = np.random.default_rng(4).poisson(1, (3, len(train)))
    weights_df = create_local_dataframe(
        spark, enumerate(resamples.T.tolist()), "id long, weights array<long>"
    )
    points_df = TASK.resampled_points(
        table(spark, train, labels).join(weights_df, "id"), 3
    )
    curve_df = tuning_curve(
        knn.out_of_bag_scores(TASK, points_df, k_grid, cell_size=64),
        "k",
        k_grid,
        prefer_larger=True,
    )
    assert_same_rows(
        curve_df.drop("n_evaluated"),
        brute_force.knn_curve(train, labels, resamples, k_grid),
    )


def test_knn_join_is_exact_and_ordered_by_distance_then_id(spark):
    (train, labels), (queries, _) = make_edge_case_points(
        1500, seed=5
    ), make_edge_case_points(150, seed=6)
    expected = []
    for i, query in enumerate(queries):
        distances = brute_force.squared_distances(query, train)
        nearest_ids = np.argsort(distances, kind="stable")[:7].tolist()
        expected += [
            (i, rank, j, float(distances[j] ** 0.5))
            for rank, j in enumerate(nearest_ids, 1)
        ]
    queries_df = table(spark, queries, labels)
    train_df = table(spark, train, labels)
    neighbours_df = knn_join(queries_df, train_df, TASK.features, "id", 7, cell_size=64)
    assert_same_rows(
        neighbours_df.selectExpr("id", "place", "neighbour.id AS other", "distance"),
        expected,
    )


def test_approximate_knn_join_has_at_least_90_percent_recall(spark):
    datasets, (train, test) = read_patient_sets(
        spark, sample_dir("sf0.1")
    ), brute_force.patient_sets(sample_dir("sf0.1"))
    result = knn_join(
        datasets.test,
        datasets.train,
        MEASUREMENTS,
        "patient_id",
        20,
        APPROXIMATE_VISIT_SHARE,
        cell_size=512,
    )
    result = result.select("patient_id", "distance").toArrow().to_pandas()
    train_points = brute_force.points(train)
    radii = [
        np.partition(brute_force.squared_distances(query, train_points), 19)[19]
        for query in brute_force.points(test)
    ]
    assert len(result) == 20 * len(test)
    assert (
        0.9
        <= np.mean(
            result.distance
            <= result.patient_id.map(dict(zip(test.patient_id, np.sqrt(radii))))
        )
        < 1
    )


def test_patient_votes_and_neighbours_match_brute_force(spark, odd_dir):
    train, test = brute_force.patient_sets(odd_dir)
    expected_votes, expected_neighbours = [], []
    for patient, query in zip(test.itertuples(), brute_force.points(test)):
        [(votes, radius)] = brute_force.knn_votes(
            query,
            brute_force.points(train),
            brute_force.classes(train),
            np.ones(len(train)),
            [20],
        )
        vote_result = (
            DIAGNOSES[votes.argmax()],
            int(votes.sum()),
            int(votes.max()),
            radius,
        )
        expected_votes.append((patient.patient_id, patient.diagnosis, *vote_result))
        distances = np.sqrt(
            brute_force.squared_distances(query, brute_force.points(train))
        )
        nearest_pdf = (
            train.assign(distance=distances)
            .sort_values(["distance", "patient_id"])
            .head(20)
        )
        expected_neighbours += [
            (patient.patient_id, rank, row.patient_id, row.diagnosis, row.distance)
            for rank, row in enumerate(nearest_pdf.itertuples(), 1)
        ]
    assert_same_rows(classify_knn(spark, odd_dir), expected_votes)
    assert_same_rows(approx_nearest_patients(spark, odd_dir), expected_neighbours)


def test_patient_tuning_curve_matches_brute_force(spark, odd_dir):
    train, _ = brute_force.patient_sets(odd_dir)
    resamples = brute_force.bootstrap(len(train))
    expected = brute_force.knn_curve(
        brute_force.points(train), brute_force.classes(train), resamples, knn.K_GRID
    )
    assert_same_rows(knn_tuning_curve(spark, odd_dir), expected)


def test_patient_search_uses_multiple_cells_and_preaggregates_tied_points(spark):
    datasets, (train, test) = read_patient_sets(
        spark, sample_dir("sf0.1")
    ), brute_force.patient_sets(sample_dir("sf0.1"))
    model = knn.KnnModel.fit(DIAGNOSIS_TASK, datasets.train, 20)
    assert model.index.points.select("cell").distinct().count() == 32

    queries = [
        *brute_force.points(test)[::10],
        *(np.eye(6)[4] * outlier for outlier in (1e30, -1e17, 1e9)),
    ]
    train_arrays = (
        brute_force.points(train),
        brute_force.classes(train),
        np.ones(len(train)),
    )
    expected = []
    for query in queries:
        [(votes, radius)] = brute_force.knn_votes(query, *train_arrays, [20])
        expected.append(
            (DIAGNOSES[votes.argmax()], int(votes.sum()), int(votes.max()), radius)
        )
    queries_df = create_local_dataframe(spark, queries, DIAGNOSIS_TASK.feature_schema)
    assert expected[-3][1] == len(train)
    assert_same_rows(
        model.transform(queries_df).select(
            "prediction", "n_voters", "n_votes", "radius"
        ),
        expected,
    )

    outlier_df = queries_df.where("pelvic_radius = 1e30")
    counts_df = model.index.search(
        outlier_df,
        20,
        lambda _, candidates, __: pa.table({"n": [len(candidates)]}),
        "n long",
        add_tied_weights,
    )
    assert_same_rows(counts_df, [(len(DIAGNOSES),)])
