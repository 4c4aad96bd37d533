"""Region-based prediction matches the majority vote of all trees while evaluating only a fraction of their leaves."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from stratafit.models import forest, trees
from stratafit.models.task import ClassificationTask
from stratafit.models.trees import LeafBitmaskPredictor, TreeBuilder


def train_tree_ensembles(features, labels, n_classes, n_batches):
    rng = np.random.default_rng(0)
    builder = TreeBuilder(features, labels, n_classes)
    return [
        builder.grow(rng.poisson(1, (10, len(features))), 2, rng)
        for _ in range(n_batches)
    ]


@pytest.mark.parametrize(
    ("n_classes", "mask_bytes"), [(1, 2**21), (2, 2**21), (4, 2**21), (4, 5000)]
)
def test_majority_vote_by_region_matches_full_traversal(
    n_classes, mask_bytes, monkeypatch
):
    monkeypatch.setattr(trees, "POINTS_PER_AREA", 200)
    monkeypatch.setattr(trees, "LEAVES_PER_MASK", 150)
    monkeypatch.setattr(trees, "MAX_MASK_BYTES", mask_bytes)
    rng = np.random.default_rng(n_classes)
    tree_batches = train_tree_ensembles(
        rng.integers(0, 12, (400, 3)) * [1.0, 1, 0],
        rng.integers(0, n_classes, 400),
        n_classes,
        5,
    )
    # Use multiples of 0.5 so that points land exactly on split thresholds.
    points = rng.integers(-2, 26, (3000, 3)) / 2
    points[::3] = points[0]
    expected = sum(
        tree_batch.votes(points, n_classes) for tree_batch in tree_batches
    ).argmax(axis=1)
    assert (
        trees.majority_vote_by_region(tree_batches, points, n_classes) == expected
    ).all()
    assert len(trees.majority_vote_by_region(tree_batches, points[:0], n_classes)) == 0


def test_leaf_lookups_per_row_decrease_with_more_out_of_bag_rows(monkeypatch):
    rng = np.random.default_rng(0)
    lookup_counts = []
    original_votes = LeafBitmaskPredictor.votes
    tree_batches = train_tree_ensembles(
        rng.random((1000, 2)), rng.integers(0, 2, 1000), 2, 2
    )

    def votes_spy(predictor, points, rows):
        lookup_counts.append(len(rows) * len(predictor.words))
        return original_votes(predictor, points, rows)

    def measure_lookups_per_row(n_rows):
        trees_table = pa.Table.from_pylist(
            [
                {"resample": 0, "mtry": 2, **tree_batch._asdict()}
                for tree_batch in tree_batches
            ]
        )
        (x, y), ones = rng.random((2, n_rows)), np.ones(n_rows, int)
        oob_table = pa.table(
            {"resample": 0 * ones, "x": x, "y": y, "class_no": ones, "n": ones}
        )
        record_batches = pa.concat_tables(
            [trees_table, oob_table], promote_options="default"
        ).to_batches(10_000)
        lookup_counts.clear()
        assert (
            sum(
                sum(batch["n"].to_pylist())
                for batch in forest._judge_in_turn(["x", "y"], 2, [2], record_batches)
            )
            == n_rows
        )
        return sum(lookup_counts) / n_rows

    monkeypatch.setattr(LeafBitmaskPredictor, "votes", votes_spy)
    assert 0 < measure_lookups_per_row(300_000) < measure_lookups_per_row(10_000) / 4


def test_out_of_bag_rows_reach_python_without_null_lists(spark, monkeypatch):
    original_evaluate = forest._judge_in_turn
    list_columns = trees.TreeBatch._fields

    def evaluate_non_null_batches(features, n_classes, mtrys, batches):
        non_null_batches = (
            batch
            for batch in batches
            if not any(batch[name].null_count for name in list_columns)
        )
        return original_evaluate(features, n_classes, mtrys, non_null_batches)

    monkeypatch.setattr(forest, "_judge_in_turn", evaluate_non_null_batches)
    task = ClassificationTask(("x",), "label", ("a", "b"))
    df = spark.range(200).selectExpr(
        "id AS x", "if(id < 90, 'a', 'b') AS label", "array(id % 2) AS weights"
    )
    scores = forest.RandomForest(task, n_trees=20).out_of_bag_scores(
        task.resampled_points(df, 1), [1]
    )
    assert [row[:3] for row in scores.collect()] == [(1, 1, 100)]
