"""Test that shuffle, broadcast and per-task data volumes stay proportional to the input size."""

from __future__ import annotations

import re

import numpy as np
import pytest

from stratafit.models import knn
from stratafit.models.task import ClassificationTask
from stratafit.models.trees import (
    LeafBitmaskPredictor,
    RankedPoints,
    TreeBuilder,
    majority_vote,
)
from stratafit.operators.significance import paired_gains
from stratafit.plans.ratings import effects
from stratafit.plans.ratings.crowd import compare_crowd_effects
from stratafit.plans.ratings.top_lists import _compute_ranking_metrics
from stratafit.sources.folders import read_csv_folder
from stratafit.storage.scratch import materialize
from tests.support import (
    assert_same_rows,
    append_data_file,
    make_table_like,
    setting,
    shuffled_bytes,
    write_files,
)


def test_recommendations_are_not_broadcast_even_when_files_are_small(spark):
    top_k_df = materialize(
        spark.range(500).selectExpr(
            "id div 10 AS user_id", "id % 10 + 1 AS place", "place AS rank"
        )
    )
    ranking_df = spark.range(1, 31).selectExpr("id AS movie_id", "id AS rank")
    relevant_df = spark.range(50).selectExpr(
        "id AS user_id", "if(id < 25, 1L, 30L) AS movie_id"
    )
    metrics_df = _compute_ranking_metrics(
        top_k_df,
        ranking_df,
        relevant_df,
        spark.range(50).selectExpr("id AS user_id", "1L AS n_liked"),
    )
    plan = metrics_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"(\w+Join) \[user_id#\d+L, rank#", plan) == ["SortMergeJoin"]
    assert_same_rows(metrics_df, [(50, 25, 10, 0.05, 0.5, 0.5)])


def test_small_csv_files_are_coalesced_into_few_tasks(spark, tmp_path):
    write_files(tmp_path, {f"{i}.csv": "class\nNormal\n" for i in range(40)})
    tracker = spark.sparkContext.statusTracker()
    with setting(spark, "spark.sql.files.maxPartitionBytes", 1024):
        previous_job_ids = set(tracker.getJobIdsForGroup())
        assert len(read_csv_folder(spark, tmp_path).collect()) == 40
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert (
        max(stage.numTasks for stage in stages) <= spark.sparkContext.defaultParallelism
    )


def make_dense_ratings(spark):
    """Return one rating for every combination of 200 users and 200 movies."""
    return spark.range(40_000).selectExpr(
        "id % 200 AS user_id", "id div 200 AS movie_id", "3 + sin(id * id) AS rating"
    )


def test_user_genre_effects_partition_count_scales_with_input(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(effects, "RATINGS_PER_TASK", 50)
    append_data_file(
        tmp_path,
        "ratings",
        make_table_like("ratings", [(i, i % 2 * i, 1, 3.0, 0) for i in range(600)]),
    )
    append_data_file(
        tmp_path,
        "movies",
        make_table_like("movies", [(1, "Title (2000)", "Drama|War|Drama")]),
    )
    effects_df = effects.user_genre_effects(spark, tmp_path)
    assert effects_df.rdd.getNumPartitions() == 12
    counts = {0: 300} | dict.fromkeys(range(1, 600, 2), 1)
    assert_same_rows(
        effects_df,
        [
            (user, genre, n, 0.0)
            for user, n in counts.items()
            for genre in ("Drama", "War")
        ],
    )


@pytest.mark.parametrize(("pile", "limit"), [(1, 1500), (40_000, 1900)])
def test_knn_shuffles_counts_in_narrowest_integer_type(spark, pile, limit):
    points_df = spark.range(1000).selectExpr(
        *("rand(1) AS x", "rand(2) AS y", "rand(3) AS z", "1L AS class_no"),
        f"transform(sequence(1, 25), i -> pmod(xxhash64(id, i), 3) * if(id = 0, {pile}, 1)) AS weights",
    )
    points_df = materialize(
        points_df.selectExpr(
            "*", "transform(weights, w -> bigint(w = 0)) AS out_of_bag"
        )
    )
    task = ClassificationTask(("x", "y", "z"), "label", ("a", "b"))
    with shuffled_bytes(spark) as shuffle_sizes:
        scores_df = materialize(
            knn.out_of_bag_scores(task, points_df, [4, 12], cell_size=64)
        )
    assert [row.accuracy for row in scores_df.collect()] == [1.0] * 50
    assert sum(shuffle_sizes) < 1000 * limit


def test_errors_are_aggregated_per_cluster_before_pairing_models(spark):
    names = [f"p{i}" for i in range(9)]
    scored_df = spark.range(2000).selectExpr(
        "id % 500 AS user", "3D AS y", *(f"sin(id * {n[1]}) AS {n}" for n in names)
    )
    with shuffled_bytes(spark) as shuffle_sizes:
        assert (
            materialize(paired_gains(scored_df, "y", names, "user", 1))
            .filter("n_clusters = 500")
            .count()
            == 36
        )
    assert sum(shuffle_sizes) < 2000 * 400


@pytest.mark.parametrize("n_classes", [1, 2, 4])
def test_leaf_bitmask_votes_match_tree_traversal(n_classes):
    rng = np.random.default_rng(n_classes)
    train_points = rng.integers(0, 12, (400, 3)).astype(float) * [1, 1, 0]
    builder = TreeBuilder(train_points, rng.integers(0, n_classes, 400), n_classes)
    forests = [
        builder.grow(rng.multinomial(400, np.full(400, 1 / 400), 10), 2, rng)
        for _ in range(3)
    ]
    predictors = [LeafBitmaskPredictor.of(forest, 3, n_classes) for forest in forests]
    # Half-integer values fall exactly on the split thresholds.
    points = rng.integers(-2, 26, (3000, 3)) / 2
    votes = [forest.votes(points, n_classes) for forest in forests]
    row_idx = np.arange(0, 3000, 2)
    for predictor, expected in zip(predictors, votes):
        assert (
            predictor.votes(RankedPoints.of(points), row_idx) == expected[row_idx]
        ).all()
    assert (
        majority_vote([*predictors[:2], forests[2]], points, n_classes)
        == sum(votes).argmax(axis=1)
    ).all()


def test_crowd_binning_shuffles_by_movie_once(spark, without_broadcast, monkeypatch):
    df = spark.range(3000).selectExpr(
        *("id AS row_id", "id % 2 * (id % 500) AS movie_id", "id div 7 AS rated_at"),
        *(
            "double(1 + id % 5) AS rating",
            "id % 11 > 0 AS is_train",
            "sin(id) AS residual",
        ),
    )
    original_to_arrow = type(df).toArrow
    monkeypatch.setattr(
        type(df), "toArrow", lambda self: original_to_arrow(materialize(self))
    )
    with shuffled_bytes(spark) as shuffle_sizes:
        assert compare_crowd_effects(df).first().n_scored == 273
    assert sum(size >= 3000 * 40 for size in shuffle_sizes) == 1
