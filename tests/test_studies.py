"""End-to-end tests for resuming interrupted studies and comparing classifiers."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stratafit.models.knn import K_GRID
from stratafit.plans.patients.comparison import (
    accuracy_leaderboard,
    model_class_errors,
    model_confusion_tables,
    model_safety_comparison,
)
from stratafit.plans.patients.preparation import DIAGNOSES
from stratafit.plans.ratings.comparison_sql import RMSE_LEADERBOARD
from stratafit.plans.ratings.exploration_sql import RATING_DISTINCT_COUNTS
from stratafit.plans.ratings.study import run_rating_study
from stratafit.session import run_concurrently
from stratafit.storage.tables import OutputFolder
from tests import brute_force
from tests.support import (
    as_tuples,
    assert_same_rows,
    append_data_file,
    make_table_like,
    run_sql,
    stop_at,
    write_files,
)


def assert_written_once(output_dir):
    table_dirs = [marker.parent.parent for marker in output_dir.rglob("_SUCCESS")]
    assert len(table_dirs) == len(set(table_dirs))


def expected_predictions(train, test):
    """Return the best row of the k-NN tuning curve and the mode, regression and k-NN reference predictions."""
    points = brute_force.points(train)
    classes = brute_force.classes(train)
    queries = brute_force.points(test)
    curve = brute_force.knn_curve(
        points, classes, brute_force.bootstrap(len(train)), K_GRID
    )
    [best] = [row for row in curve if row[-1]]
    votes = (
        brute_force.knn_votes(query, points, classes, np.ones(len(points)), best[:1])
        for query in queries
    )
    return best, {
        "mode": np.full(len(test), np.bincount(classes).argmax()),
        "regression": brute_force.softmax_probabilities(
            points, classes, queries
        ).argmax(axis=1),
        "knn": np.array([counts.argmax() for [(counts, _)] in votes]),
    }


def test_resumed_rating_study_matches_sql_reference(spark, odd_dir, tmp_path):
    archives = as_tuples(pq.read_table(odd_dir / "rating_archives.parquet"))
    output_dir = tmp_path / "output"
    write_files(
        tmp_path / "in",
        {f"export-{archive_id}.zip": content for archive_id, _, content in archives},
    )
    with stop_at("errors"):
        run_rating_study(spark, tmp_path / "in", output_dir)
    rmse_df = run_rating_study(spark, tmp_path / "in", output_dir)

    rows = [
        (f"{archive_id}-{line_no}", *rest)
        for archive_id, line_no, *rest in brute_force.parse_archived_ratings(archives)
    ]
    tables = {
        "ratings": pa.table(
            list(zip(*rows)),
            names=["row_id", "user_id", "movie_id", "rating", "rated_at"],
        ),
        "movies": make_table_like(
            "movies",
            [movie[:3] for movie in brute_force.parse_archived_catalogue(archives)],
        ),
    }
    output = OutputFolder(spark, output_dir)
    assert_same_rows(rmse_df, run_sql(RMSE_LEADERBOARD, **tables))
    assert_same_rows(
        output.read("entity_counts"), run_sql(RATING_DISTINCT_COUNTS, **tables)
    )
    n_train = output.read("rating_sets").where("set_name = 'train'").count()
    histograms = {
        "rating_histogram": "n",
        "ratings_per_movie": "n_ratings",
        "ratings_per_user": "n_ratings",
    }
    for table, count_col in histograms.items():
        assert output.read(table).groupBy().sum(count_col).first()[0] == n_train
    assert_written_once(output_dir)


def test_accuracy_confusion_matrices_and_error_breakdowns_are_consistent(
    spark, odd_dir
):
    train, test = brute_force.patient_sets(odd_dir)
    actual, (_, predictions) = brute_force.classes(test), expected_predictions(
        train, test
    )
    cells, class_errors, safety_ranking, (_, test_metrics) = run_concurrently(
        spark,
        lambda: model_confusion_tables(spark, odd_dir).collect(),
        lambda: model_class_errors(spark, odd_dir).collect(),
        lambda: model_safety_comparison(spark, odd_dir).collect(),
        lambda: accuracy_leaderboard(spark, odd_dir).collect(),
    )
    for model, predicted in predictions.items():
        assert test_metrics[f"{model}_accuracy"] == pytest.approx(
            np.mean(predicted == actual)
        )

    assert len(cells) == 36
    for cell in cells:
        is_actual = actual == DIAGNOSES.index(cell.actual)
        assert cell.n_actual == is_actual.sum()
        if cell.model in predictions:
            assert cell.n == np.sum(
                is_actual & (predictions[cell.model] == DIAGNOSES.index(cell.predicted))
            )

    diagonal = [cell for cell in cells if cell.predicted == cell.actual]
    assert_same_rows(
        [
            (row.model, row.class_name, row.n_correct, row.n_missed)
            for row in class_errors
        ],
        [
            (cell.model, cell.actual, cell.n, cell.n_actual - cell.n)
            for cell in diagonal
        ],
    )
    assert sorted(row.place for row in safety_ranking) == [1, 2, 3]
    for row in safety_ranking:
        assert row.n_correct == sum(
            cell.n for cell in diagonal if cell.model == row.model
        )
        assert (
            row.n_correct + row.n_missed + row.n_swapped + row.n_false_alarm
            == row.n_rows
            == len(test)
        )


def test_leaderboard_handles_single_patient_with_empty_training_set(spark, tmp_path):
    append_data_file(
        tmp_path, "patients", make_table_like("patients", [(1, *[1.0] * 6, "Normal")])
    )
    train_metrics, test_metrics = accuracy_leaderboard(spark, tmp_path).collect()
    assert train_metrics == ("train", 0, *[None] * 6, 500)
    assert test_metrics == ("test", 1, *[0.0] * 4, None, None, 500)
