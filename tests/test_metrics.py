"""Test error and agreement metrics on inputs small enough to verify by hand."""

from __future__ import annotations

from stratafit.operators.metrics import (
    accuracy_kappa,
    class_errors,
    confusion_matrix,
    error_report,
    tuning_curve,
)
from stratafit.operators.significance import paired_gains
from stratafit.plans.patients.comparison import rank_by_safety
from stratafit.plans.patients.preparation import DIAGNOSES
from stratafit.session import create_local_dataframe
from tests.support import assert_same_rows

# Confusion matrices of three equally accurate models on 31 patients; rows are predicted, columns are actual.
MATRICES = {
    "regression": [[3, 1, 1], [3, 8, 0], [0, 1, 14]],
    "knn": [[3, 1, 0], [3, 8, 1], [0, 1, 14]],
    "random_forest": [[4, 2, 0], [2, 7, 1], [0, 1, 14]],
}
CELLS = [
    (model, predicted, actual, n)
    for model, matrix in MATRICES.items()
    for predicted, counts in zip(DIAGNOSES, matrix)
    for actual, n in zip(DIAGNOSES, counts)
]


def pairs(spark, cells=CELLS):
    nonzero_cells = [cell for cell in cells if cell[3]]
    return create_local_dataframe(
        spark, nonzero_cells, "model string, predicted string, actual string, n long"
    )


def test_confusion_matrix_fills_missing_cells_with_zero(spark):
    assert_same_rows(confusion_matrix(pairs(spark), DIAGNOSES, ["model"]), CELLS)


def test_kappa_distinguishes_models_with_equal_accuracy(spark):
    kappas = {"regression": 0.687919, "knn": 0.685811, "random_forest": 0.69}
    expected = [(model, 31, 0.806452, kappa) for model, kappa in kappas.items()]
    assert_same_rows(
        accuracy_kappa(pairs(spark), DIAGNOSES, ["model"]), expected, tolerance=1e-6
    )


def test_kappa_is_null_when_only_one_class_occurs(spark):
    assert_same_rows(
        accuracy_kappa(pairs(spark, [("any", "Normal", "Normal", 3)]), DIAGNOSES),
        [(3, 1.0, None)],
    )


def test_errors_per_class(spark):
    assert_same_rows(
        class_errors(pairs(spark).filter("model = 'knn'"), DIAGNOSES),
        [
            ("Hernia", 3, 1, 3, 3 / 6, 3 / 4),
            ("Normal", 8, 4, 2, 8 / 10, 8 / 12),
            ("Spondylolisthesis", 14, 1, 1, 14 / 15, 14 / 15),
        ],
    )


def test_rank_by_safety_orders_models_by_error_severity(spark):
    assert_same_rows(
        rank_by_safety(pairs(spark), 3),
        [
            ("random_forest", 31, 25, 3, 0, 3, 1),
            ("regression", 31, 25, 3, 1, 2, 2),
            ("knn", 31, 25, 4, 0, 2, 3),
        ],
    )


def test_rmse_is_null_when_any_prediction_is_missing(spark):
    scored_df = create_local_dataframe(
        spark,
        [(4.0, 1.0, 2.0), (5.0, 1.0, None)],
        "truth double, whole double, partial double",
    )
    expected = [("whole", 2, 0, 12.5**0.5, 12.5**0.5), ("partial", 2, 1, None, 2.0)]
    assert_same_rows(error_report(scored_df, "truth", ["whole", "partial"]), expected)


def test_tuning_curve_skips_null_scores_and_keeps_unevaluated_grid_values(spark):
    scores_df = create_local_dataframe(
        spark,
        [(1, 4, 1.0, None), (1, 6, 0.5, 0.25)],
        "k int, n long, accuracy double, kappa double",
    )
    expected = [
        (1, 0.75, 0.125**0.5, 0.25, None, 10, True),
        (2, None, None, None, None, 0, False),
    ]
    assert_same_rows(tuning_curve(scores_df, "k", [1, 2], prefer_larger=True), expected)


def test_paired_gains_and_clustered_standard_errors_match_manual_calculation(spark):
    rows = [
        (1, 0.0, 2.0, 1.0, 1.0, None),
        (1, 0.0, 1.0, 0.0, None, None),
        (2, 0.0, 3.0, 2.0, None, None),
    ]
    scored_df = create_local_dataframe(
        spark, rows, "user int, y double, p1 double, p2 double, p3 double, p4 double"
    )
    gains = {
        row[:2]: row[2:]
        for row in paired_gains(
            scored_df, "y", ["p1", "p2", "p3", "p4", "p1"], "user", 1
        ).collect()
    }
    # From p1 to p2, squared errors drop by 3, 1 and 5. Per-user residual sums are -2 and 2, so SE = sqrt(8 * 2) / 3.
    assert gains[1, 2] == (3, 2, 3.0, 4 / 3, 1 / 3, 2 / 3, "better")
    assert gains[2, 5] == (3, 2, -3.0, 4 / 3, 2 / 3, 1 / 3, "worse")
    assert gains[1, 5] == (3, 2, 0.0, 0.0, 1 / 3, 1 / 3, "undecided")
    assert gains[1, 3] == (1, 1, 3.0, None, 0.0, 1.0, "undecided")
    assert gains[1, 4] == (0, 0, None, None, None, None, "undecided")
