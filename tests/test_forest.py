"""Test decision trees against exhaustive search, and random forests on held-out accuracy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from stratafit.models import forest as forest_module
from stratafit.models.forest import ForestModel, RandomForest, mtry_grid
from stratafit.models.task import ClassificationTask
from stratafit.models.trees import TreeBatch, TreeBuilder, majority_vote
from stratafit.plans.patients.classifiers import (
    classify_forest,
    classify_softmax,
    diagnose_intake,
    forest_tuning_curve,
)
from stratafit.plans.patients.preparation import (
    DIAGNOSES,
    DIAGNOSIS_TASK,
    read_patient_sets,
)
from stratafit.storage.scratch import materialize
from stratafit.storage.tables import OutputFolder
from tests import brute_force
from tests.support import as_tuples, assert_same_rows, run_sql, sample_dir, setting


@pytest.fixture(scope="module")
def data_dir():
    return sample_dir("sf0.01")


def knn_predictions(data_dir, queries):
    train, _ = brute_force.patient_sets(data_dir)
    train_arrays = (
        brute_force.points(train),
        brute_force.classes(train),
        np.ones(len(train)),
    )
    return np.array(
        [
            DIAGNOSES[brute_force.knn_votes(query, *train_arrays, [20])[0][0].argmax()]
            for query in queries
        ]
    )


@pytest.fixture(scope="module")
def knn_accuracy(data_dir):
    _, test = brute_force.patient_sets(data_dir)
    return np.mean(
        knn_predictions(data_dir, brute_force.points(test)) == test.diagnosis
    )


def impurity(labels, weights, left_mask):
    child_counts = (
        np.bincount(labels[mask], weights[mask]) for mask in (left_mask, ~left_mask)
    )
    return sum(
        counts.sum() - (counts**2).sum() / counts.sum() for counts in child_counts
    )


def test_points_reach_correct_leaf_at_every_depth():
    # Right-skewed tree: node 2i routes values <= i to a leaf of class i, and the rest to its right child.
    depth = 11
    nodes = [node for i in range(depth) for node in ((0, i, 2 * i + 1), (-1, 0, i))] + [
        (-1, 0, depth)
    ]
    tree_batch = TreeBatch(*map(np.array, zip(*nodes)))
    points = np.array([*range(depth + 1), -np.inf, np.inf, np.nan])[:, None]
    assert tree_batch.votes(points, depth + 1).argmax(axis=1).tolist() == [
        *range(depth + 1),
        0,
        depth,
        0,
    ]


@pytest.mark.parametrize("seed", range(4))
def test_splits_minimize_impurity_and_trees_are_fully_grown(seed):
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(200, 3)).round(seed)
    classes = rng.integers(0, 3, 200)
    bag_weights = rng.integers(0, 3, (2, 200)) * 10 ** (3 * seed)
    tree_batch = TreeBuilder(points, classes, 3).grow(bag_weights, 3, rng)
    votes = np.zeros((200, 3), int)

    def check_subtree(node, weights, node_mask):
        samples, labels, counts = (
            column[node_mask & (weights > 0)] for column in (points, classes, weights)
        )
        feature, threshold, target = (column[node] for column in tree_batch)
        if feature < 0:
            assert len(set(labels)) == 1 or len(np.unique(samples, axis=0)) == 1
            assert target == np.bincount(labels, counts).argmax()
            votes[node_mask, target] += 1
            return
        best = min(
            impurity(labels, counts, column <= split)
            for column in samples.T
            for split in np.unique(column)[:-1]
        )
        assert impurity(
            labels, counts, samples[:, feature] <= threshold
        ) == pytest.approx(best, abs=1e-9 * counts.sum())
        check_subtree(target, weights, node_mask & (points[:, feature] <= threshold))
        check_subtree(target + 1, weights, node_mask & (points[:, feature] > threshold))

    for root, weights in enumerate(bag_weights):
        check_subtree(root, weights, np.ones(200, bool))
    assert (tree_batch.votes(points, 3) == votes).all()


def test_majority_vote_with_early_stopping_matches_full_vote():
    rng = np.random.default_rng(0)
    points, queries = rng.normal(size=(2, 300, 2))
    builder = TreeBuilder(
        points, (points[:, 0] + rng.normal(size=300)).round().clip(0, 2).astype(int), 3
    )
    batches = [builder.grow(rng.integers(0, 3, (2, 300)), 1, rng) for _ in range(6)]
    assert (
        majority_vote(batches, queries, 3)
        == sum(batch.votes(queries, 3) for batch in batches).argmax(axis=1)
    ).all()


def test_streamed_out_of_bag_scores_match_brute_force(spark, odd_dir, monkeypatch):
    points_df = materialize(
        DIAGNOSIS_TASK.resampled_points(
            read_patient_sets(spark, odd_dir).resampled(3), 3
        )
    )
    forest = RandomForest(DIAGNOSIS_TASK, n_trees=25, rows_per_tree=100)
    points_pdf = points_df.toArrow().to_pandas()
    batches_pdf = (
        forest._grow(forest_module._keyed_by_value(DIAGNOSIS_TASK, points_df), [2, 6])
        .toArrow()
        .to_pandas()
    )
    expected = []
    for (resample, mtry), trees_pdf in batches_pdf.groupby(["resample", "mtry"]):
        oob_pdf = points_pdf.loc[
            points_pdf.index.repeat(points_pdf.out_of_bag.str[resample])
        ]
        batches = (
            TreeBatch(*arrays)
            for arrays in trees_pdf[list(TreeBatch._fields)].itertuples(index=False)
        )
        votes = sum(batch.votes(brute_force.points(oob_pdf), 3) for batch in batches)
        scores = brute_force.accuracy_and_kappa(
            votes.argmax(axis=1), oob_pdf.class_no.to_numpy()
        )
        expected.append((int(resample) + 1, int(mtry), len(oob_pdf), *scores))
    monkeypatch.setattr(forest_module, "OUT_OF_BAG_ROWS_PER_TASK", 35)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 4):
        assert_same_rows(forest.out_of_bag_scores(points_df, [2, 6]), expected)


def test_mtry_grid_spans_two_to_all_features():
    assert (mtry_grid(6), mtry_grid(1)) == ((2, 4, 6), (1,))


@pytest.mark.parametrize(
    ("n_trees", "mtry", "complaint"), [(19, 2, "20 trees"), (20, 7, "from 1 to 6")]
)
def test_rejects_invalid_hyperparameters(spark, n_trees, mtry, complaint):
    with pytest.raises(ValueError, match=complaint):
        RandomForest(DIAGNOSIS_TASK, n_trees).fit(spark.range(1), mtry)


def test_forest_accuracy_is_close_to_knn(spark, data_dir, knn_accuracy):
    scored_pdf = classify_forest(spark, data_dir).toArrow().to_pandas()
    probabilities = scored_pdf.filter(like="p_").to_numpy()
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert list(scored_pdf.prediction) == [
        DIAGNOSES[i] for i in probabilities.argmax(axis=1)
    ]
    assert np.mean(scored_pdf.prediction == scored_pdf.diagnosis) == pytest.approx(
        knn_accuracy, abs=0.05
    )


def test_subsampled_forest_is_accurate_and_deterministic_after_save_and_load(
    spark, data_dir, knn_accuracy, tmp_path, monkeypatch
):
    datasets = read_patient_sets(spark, data_dir)
    forest = RandomForest(DIAGNOSIS_TASK, n_trees=35, rows_per_tree=300)
    forest.fit(datasets.train, mtry=4).save(OutputFolder(spark, tmp_path))
    loaded_model = ForestModel.load(OutputFolder(spark, tmp_path))
    samples = [set(batch["keys"]) for batch in loaded_model.groves.collect()]
    assert [len(sample) for sample in samples] == pytest.approx([300] * 4, abs=60)
    assert len(set.union(*samples)) > 800

    scored_df = loaded_model.transform(datasets.test)
    assert scored_df.selectExpr("avg(int(prediction = diagnosis))").first()[
        0
    ] == pytest.approx(knn_accuracy, abs=0.05)
    monkeypatch.setattr(forest_module, "NODES_PER_PASS", 800)
    assert_same_rows(
        forest.fit(datasets.train.repartition(5), mtry=4).transform(datasets.test),
        as_tuples(scored_df),
    )


def test_tuning_scores_all_out_of_bag_rows_without_leakage(
    spark, data_dir, knn_accuracy, tmp_path
):
    train, _ = brute_force.patient_sets(data_dir)
    curve = sorted(forest_tuning_curve(spark, data_dir, tmp_path).collect())
    assert [row.mtry for row in curve] == [2, 4, 6]
    assert [row for row in curve if row.is_best] == [
        max(curve, key=lambda row: row.accuracy_mean)
    ]
    for row in curve:
        assert row.n_evaluated == np.sum(brute_force.bootstrap(len(train)) == 0)
        assert (
            row.kappa_mean < row.accuracy_mean == pytest.approx(knn_accuracy, abs=0.05)
        )
    assert OutputFolder(spark, tmp_path).read("forest_resamples").count() == 75


def test_diagnose_intake_scores_valid_rows_and_rejects_invalid_rows(
    spark, data_dir, tmp_path
):
    intake_pdf = run_sql(
        "SELECT DISTINCT * FROM patient_intake ORDER BY intake_id", data_dir
    ).to_pandas()
    results_pdf = (
        diagnose_intake(spark, data_dir, tmp_path)
        .toArrow()
        .sort_by("intake_id")
        .to_pandas()
    )
    assert list(results_pdf.intake_id) == list(intake_pdf.intake_id)
    assert list(results_pdf.status) == brute_force.intake_statuses(intake_pdf)

    is_scored = results_pdf.status == "scored"
    assert results_pdf[~is_scored][["prediction", "confidence"]].isna().all(axis=None)
    assert results_pdf.confidence[is_scored].between(1 / 3, 1).all()
    knn_labels = knn_predictions(data_dir, brute_force.points(intake_pdf[is_scored]))
    assert np.mean(results_pdf.prediction[is_scored] == knn_labels) >= 0.85
    assert (
        OutputFolder(spark, tmp_path).read("refused_intake").count()
        == sum(~is_scored)
        > 0
    )


def test_root_splits_use_informative_feature_and_respect_mtry_on_large_data(spark):
    df = spark.range(70_000).selectExpr(
        "1e6 * rand(1) AS noise", "rand(2) AS other", "rand(3) AS signal"
    )
    df = df.selectExpr("*", "if(signal > 0.3, 'a', 'b') AS label")
    forest = RandomForest(
        ClassificationTask(("noise", "other", "signal"), "label", ("a", "b")),
        n_trees=20,
    )
    all_feature_roots, single_feature_roots = (
        forest.fit(df, mtry)
        .groves.selectExpr("inline(slice(arrays_zip(feature, threshold), 1, 10))")
        .collect()
        for mtry in (3, 1)
    )
    assert [tuple(root) for root in all_feature_roots] == [
        (2, pytest.approx(0.3, abs=0.001))
    ] * 20
    assert {root.feature for root in single_feature_roots} == {0, 1, 2}
