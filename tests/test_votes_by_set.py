"""Batched tree traversal produces the same votes as per-point traversal."""

from __future__ import annotations

import numpy as np
import pytest

from stratafit.models import forest, trees
from stratafit.models.task import ClassificationTask
from stratafit.models.trees import TreeBatch, TreeBuilder
from tests.support import setting


@pytest.mark.parametrize("n_classes", [1, 2, 4])
def test_bitset_traversal_matches_per_point_traversal(n_classes):
    rng = np.random.default_rng(n_classes)
    builder = TreeBuilder(
        rng.integers(0, 12, (400, 3)) * [1.0, 1, 0],
        rng.integers(0, n_classes, 400),
        n_classes,
    )
    tree_batches = [
        builder.grow(rng.poisson(1, (n_trees, 400)), 2, rng) for n_trees in (10, 10, 3)
    ]
    # Use multiples of 0.5 so that points land exactly on split thresholds.
    points = rng.choice([*np.arange(-1, 13, 0.5), np.nan, np.inf, -np.inf], (3001, 3))
    for subset in (points, points[:64], points[:1]):
        expected = sum(
            tree_batch.votes(subset, n_classes) for tree_batch in tree_batches
        )
        assert (
            trees.BitsetTraversal.of(tree_batches, 3).votes(subset, n_classes)
            == expected
        ).all()


def test_votes_stay_aligned_with_rows_when_batches_are_scored_together(
    spark, monkeypatch
):
    monkeypatch.setattr(forest, "ROWS_PER_POLL", 100)
    df = spark.range(1500).selectExpr(
        "sin(id) AS x", "nullif(id % 17, 0) AS y", "if(id % 3 = 0, 'a', 'b') AS label"
    )
    model = forest.RandomForest(
        ClassificationTask(("x", "y"), "label", ("a", "b")), n_trees=20
    ).fit(df, 1)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 32):
        predictions = model.transform(df).toArrow().to_pandas()
    tree_batches = [
        TreeBatch(*map(np.array, row))
        for row in model.groves.select(*TreeBatch._fields).collect()
    ]
    expected = sum(
        tree_batch.votes(predictions[["x", "y"]].to_numpy(), 2)
        for tree_batch in tree_batches
    )
    has_all_features = predictions.y.notna()
    assert (
        len(predictions) == 1500
        and predictions.probabilities[~has_all_features].isna().all()
    )
    assert (
        np.stack(predictions.probabilities[has_all_features].tolist())
        == expected[has_all_features] / 20
    ).all()
