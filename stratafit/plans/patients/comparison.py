"""Jobs that compare the four classifiers by accuracy, confusion matrix and error severity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafit.functions.sql import text
from stratafit.models.forest import N_TREES, ROWS_PER_TREE
from stratafit.models.knn import KnnModel
from stratafit.models.majority import MajorityModel
from stratafit.models.softmax import SoftmaxModel
from stratafit.operators.metrics import (
    to_prediction_pairs,
    class_errors,
    confusion_matrix,
)
from stratafit.operators.ranking import get_top_k
from stratafit.plans.patients.classifiers import (
    MTRY,
    N_NEIGHBOURS,
    TUNING_ROWS_PER_TREE,
    bootstrap_points,
    fit_forest,
    tune_forest,
    tune_knn,
)
from stratafit.plans.patients.preparation import (
    DIAGNOSES,
    DIAGNOSIS_TASK,
    HEALTHY,
    PatientSets,
    read_patient_sets,
)
from stratafit.session import run_concurrently, lazy_once, create_local_dataframe
from stratafit.storage.tables import OutputFolder

MODELS = ("mode", "regression", "knn", "random_forest")

_ACCURACY_SCHEMA = (
    "set_name string, n_rows bigint, mode_accuracy double, regression_accuracy double, knn_accuracy double, "
    "forest_accuracy double, best_k int, best_mtry int, n_trees int"
)


def compare_classifiers(
    datasets: PatientSets,
    output: OutputFolder,
    n_trees: int,
    rows_per_tree: int,
    tuning_rows_per_tree: int,
) -> DataFrame:
    """Tune, refit and evaluate the four classifiers, saving both tuning curves, the confusion matrices and accuracy.

    The `train` row reports in-sample accuracy for the majority-class and regression models. k-NN
    and random forest would look nearly perfect in-sample, so it reports their best mean
    out-of-bag accuracy instead.
    """
    get_points = lazy_once(lambda: bootstrap_points(datasets))

    def compute_forest_curve() -> DataFrame:
        return tune_forest(get_points(), n_trees, tuning_rows_per_tree, output)

    (k, knn_accuracy), (mtry, forest_accuracy), baseline_confusion_df = (
        run_concurrently(
            output.spark,
            lambda: _get_best_setting(
                output.stage("knn_tuning", lambda: tune_knn(get_points())), "k"
            ),
            lambda: _get_best_setting(
                output.stage("forest_tuning", compute_forest_curve), "mtry"
            ),
            lambda: output.stage(
                "baseline_confusions",
                lambda: _baseline_confusions(datasets, ["train", "test"]),
            ),
        )
    )

    def build_test_matrices() -> DataFrame:
        tuned_confusion_dfs = run_concurrently(
            output.spark,
            lambda: _knn_confusions(datasets, k),
            lambda: _forest_confusions(datasets, mtry, n_trees, rows_per_tree),
        )
        return _union_all(
            [baseline_confusion_df.filter("set_name = 'test'"), *tuned_confusion_dfs]
        )

    def build_accuracy_table() -> DataFrame:
        confusion_df = output.stage("test_confusions", build_test_matrices).union(
            baseline_confusion_df.filter("set_name = 'train'")
        )
        train_scores, test_scores = _compute_accuracies(confusion_df, datasets)
        train_scores |= {"knn": knn_accuracy, "random_forest": forest_accuracy}
        rows = [
            (*scores.values(), k, mtry, n_trees)
            for scores in (train_scores, test_scores)
        ]
        return create_local_dataframe(output.spark, rows, _ACCURACY_SCHEMA).coalesce(1)

    return output.stage("accuracy", build_accuracy_table)


def accuracy_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_trees: int = N_TREES,
    rows_per_tree: int = ROWS_PER_TREE,
    tuning_rows_per_tree: int = TUNING_ROWS_PER_TREE,
) -> DataFrame:
    """Compare the accuracy of the majority-class, regression, tuned k-NN and tuned random forest models."""
    datasets = read_patient_sets(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    return compare_classifiers(
        datasets, output, n_trees, rows_per_tree, tuning_rows_per_tree
    )


def model_confusion_tables(
    spark: SparkSession,
    data_dir: str,
    n_trees: int = N_TREES,
    rows_per_tree: int = ROWS_PER_TREE,
) -> DataFrame:
    """Compute each classifier's confusion matrix on the test set, using a tuned k for k-NN."""
    datasets = read_patient_sets(spark, data_dir)
    confusion_dfs = run_concurrently(
        spark,
        lambda: _baseline_confusions(datasets, ["test"]),
        lambda: _knn_confusions(
            datasets, _get_best_setting(tune_knn(bootstrap_points(datasets)), "k")[0]
        ),
        lambda: _forest_confusions(datasets, MTRY, n_trees, rows_per_tree),
    )
    return _union_all(confusion_dfs).selectExpr(
        "model",
        "predicted",
        "actual",
        "n",
        "sum(n) OVER (PARTITION BY model, actual) AS n_actual",
    )


def model_class_errors(
    spark: SparkSession,
    data_dir: str,
    n_trees: int = N_TREES,
    rows_per_tree: int = ROWS_PER_TREE,
) -> DataFrame:
    """Compute true positives, false positives and false negatives per classifier and diagnosis."""
    return class_errors(
        model_confusion_tables(spark, data_dir, n_trees, rows_per_tree),
        DIAGNOSES,
        ["model"],
    )


def rank_by_safety(confusion_df: DataFrame, n_models: int) -> DataFrame:
    """Count each model's errors by type and rank the models, comparing the most severe error type first."""
    healthy_sql = text(HEALTHY)
    conditions = {
        "n_rows": "true",
        "n_correct": "predicted = actual",
        "n_missed": f"predicted = {healthy_sql} AND actual <> {healthy_sql}",
        "n_swapped": f"predicted <> actual AND {healthy_sql} NOT IN (predicted, actual)",
        "n_false_alarm": f"actual = {healthy_sql} AND predicted <> {healthy_sql}",
    }
    errors_df = confusion_df.groupBy("model").agg(
        *(
            F.expr(f"sum(if({condition}, n, 0)) AS {name}")
            for name, condition in conditions.items()
        )
    )
    ranked_df = get_top_k(
        errors_df, ["n_missed", "n_swapped", F.desc("n_correct"), "model"], n_models
    )
    return ranked_df.select(*errors_df.columns, "place")


def model_safety_comparison(
    spark: SparkSession,
    data_dir: str,
    n_trees: int = N_TREES,
    rows_per_tree: int = ROWS_PER_TREE,
) -> DataFrame:
    """Rank the classifiers (excluding `mode`) by false negatives, misclassified conditions and false positives."""
    confusion_df = model_confusion_tables(
        spark, data_dir, n_trees, rows_per_tree
    ).filter("model <> 'mode'")
    return rank_by_safety(confusion_df, len(MODELS) - 1)


def _get_best_setting(
    curve_df: DataFrame, parameter: str
) -> tuple[int | None, float | None]:
    """Return the best parameter value and its mean accuracy, or (None, None) if no patient was out-of-bag."""
    best_rows = curve_df.filter("is_best").select(parameter, "accuracy_mean").collect()
    return tuple(best_rows[0]) if best_rows else (None, None)


def _compute_accuracies(confusion_df: DataFrame, datasets: PatientSets) -> list[dict]:
    """Return the set name, row count and per-model accuracy for the train and test sets."""
    row_counts = dict(datasets.rows.groupBy("set_name").count().collect())
    correct_counts = (
        confusion_df.filter("predicted = actual")
        .groupBy("set_name", "model")
        .sum("n")
        .collect()
    )
    accuracies = {
        (set_name, model): n / row_counts[set_name]
        for set_name, model, n in correct_counts
        if set_name in row_counts
    }
    return [
        {
            "set_name": name,
            "n_rows": row_counts.get(name, 0),
            **{model: accuracies.get((name, model)) for model in MODELS},
        }
        for name in ("train", "test")
    ]


def _baseline_confusions(datasets: PatientSets, set_names: list[str]) -> DataFrame:
    models = {
        "mode": MajorityModel.fit(DIAGNOSIS_TASK, datasets.train),
        "regression": SoftmaxModel.fit(DIAGNOSIS_TASK, datasets.train),
    }
    return _union_all(
        [
            _build_confusion_matrix(
                model.transform(datasets.rows.filter(f"set_name = {text(set_name)}")),
                name,
                set_name,
            )
            for name, model in models.items()
            for set_name in set_names
        ]
    )


def _knn_confusions(datasets: PatientSets, k: int | None) -> DataFrame:
    model = KnnModel.fit(DIAGNOSIS_TASK, datasets.train, k or N_NEIGHBOURS)
    return _build_confusion_matrix(model.transform(datasets.test), "knn", "test")


def _forest_confusions(
    datasets: PatientSets, mtry: int | None, n_trees: int, rows_per_tree: int
) -> DataFrame:
    model = fit_forest(datasets.train, n_trees, rows_per_tree, mtry or MTRY)
    return _build_confusion_matrix(
        model.transform(datasets.test), "random_forest", "test"
    )


def _build_confusion_matrix(
    scored_df: DataFrame, model_name: str, set_name: str
) -> DataFrame:
    confusion_df = confusion_matrix(
        to_prediction_pairs(scored_df, "prediction", "diagnosis"), DIAGNOSES
    )
    return confusion_df.selectExpr(
        f"{text(set_name)} AS set_name", f"{text(model_name)} AS model", "*"
    )


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
