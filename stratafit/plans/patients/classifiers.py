"""Jobs that diagnose patients with a single classifier, plus hyperparameter tuning for k-NN and random forest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafit.functions.sql import double, text
from stratafit.models import knn
from stratafit.models.forest import (
    N_TREES,
    ROWS_PER_TREE,
    ForestModel,
    RandomForest,
    mtry_grid,
)
from stratafit.models.majority import MajorityModel
from stratafit.models.softmax import SoftmaxModel
from stratafit.models.task import ClassificationTask
from stratafit.operators.metrics import tuning_curve
from stratafit.operators.neighbours import knn_join
from stratafit.operators.sampling import RESAMPLES
from stratafit.plans.patients.preparation import (
    DIAGNOSES,
    DIAGNOSIS_TASK,
    HEALTHY,
    PatientSets,
    measurement_reject_reason,
    read_patient_sets,
)
from stratafit.sources.tables import MEASUREMENTS, read_table
from stratafit.storage.scratch import materialize
from stratafit.storage.tables import OutputFolder

N_NEIGHBOURS = 20
MTRY = 4
# Tuning trains 75 forests, so it defaults to a smaller sample per tree than the final forest.
TUNING_ROWS_PER_TREE = 2_500
# Approximate search visits only the cells within this fraction of a patient's search radius.
APPROXIMATE_VISIT_SHARE = 0.5

PROBABILITY_COLUMNS = tuple(
    f"probabilities[{i}] AS p_{name.lower()}" for i, name in enumerate(DIAGNOSES)
)


def bootstrap_points(datasets: PatientSets) -> DataFrame:
    """Return the distinct training points with their weights in each bootstrap resample."""
    return materialize(DIAGNOSIS_TASK.resampled_points(datasets.resampled(), RESAMPLES))


def tune_knn(points_df: DataFrame) -> DataFrame:
    """Compute the out-of-bag accuracy for each k. Ties go to the larger k, which gives a smoother model."""
    scores_df = knn.out_of_bag_scores(DIAGNOSIS_TASK, points_df)
    return tuning_curve(scores_df, "k", knn.K_GRID, prefer_larger=True).drop(
        "n_evaluated"
    )


def fit_forest(
    train_df: DataFrame, n_trees: int, rows_per_tree: int, mtry: int = MTRY
) -> ForestModel:
    """Fit the random forest used by all patient jobs, with up to roughly `rows_per_tree` patients per tree."""
    return RandomForest(DIAGNOSIS_TASK, n_trees, rows_per_tree).fit(
        train_df, mtry, "patient_id"
    )


def tune_forest(
    points_df: DataFrame, n_trees: int, rows_per_tree: int, output: OutputFolder
) -> DataFrame:
    """Compute the out-of-bag accuracy for each `mtry` and save the per-resample scores."""
    forest = RandomForest(DIAGNOSIS_TASK, n_trees, rows_per_tree)
    mtry_values = mtry_grid(len(MEASUREMENTS))
    scores_df = output.stage(
        "forest_resamples", lambda: forest.out_of_bag_scores(points_df, mtry_values)
    )
    curve_df = tuning_curve(scores_df, "mtry", mtry_values, prefer_larger=False)
    return curve_df.selectExpr("* EXCEPT (is_best)", f"{n_trees} AS n_trees", "is_best")


def with_intake_status(intake_df: DataFrame) -> DataFrame:
    """Add `status`: `scored` if the measurements pass validation, otherwise the reject reason."""
    return intake_df.withColumn(
        "status", F.coalesce(measurement_reject_reason(), F.lit("scored"))
    )


def classify_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most frequent training diagnosis for every test patient, as a baseline."""
    datasets = read_patient_sets(spark, data_dir)
    model = MajorityModel.fit(DIAGNOSIS_TASK, datasets.train)
    return model.transform(datasets.test).selectExpr(
        *("patient_id", "diagnosis", "prediction"),
        f"{double(model.share)} AS train_share",
        "prediction = diagnosis AS is_correct",
    )


def classify_softmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose the test patients with multinomial logistic regression on the six measurements."""
    datasets = read_patient_sets(spark, data_dir)
    scored_df = SoftmaxModel.fit(DIAGNOSIS_TASK, datasets.train).transform(
        datasets.test
    )
    return scored_df.selectExpr(
        "patient_id", "diagnosis", "prediction", *PROBABILITY_COLUMNS
    )


def softmax_coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the converged regression as a coefficient table for scoring in other systems."""
    model = SoftmaxModel.fit(DIAGNOSIS_TASK, read_patient_sets(spark, data_dir).train)
    return OutputFolder(spark, output_dir).write(
        "coefficients", model.coefficient_table(spark).coalesce(1)
    )


def classify_abnormal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the test patients with binary logistic regression, merging both abnormal diagnoses into one class."""
    datasets = read_patient_sets(spark, data_dir)
    screening_task = ClassificationTask(
        MEASUREMENTS, "condition", (HEALTHY, "Abnormal")
    )
    train_df = datasets.train.selectExpr(
        "*", f"if(diagnosis = {text(HEALTHY)}, diagnosis, 'Abnormal') AS condition"
    )
    return (
        SoftmaxModel.fit(screening_task, train_df)
        .transform(datasets.test)
        .selectExpr(
            "patient_id",
            f"diagnosis <> {text(HEALTHY)} AS is_abnormal",
            "probabilities[1] AS p_abnormal",
            "probabilities[1] >= 0.5 AS flagged",
        )
    )


def classify_knn(
    spark: SparkSession, data_dir: str, k: int = N_NEIGHBOURS
) -> DataFrame:
    """Diagnose the test patients with exact k-nearest-neighbour classification."""
    datasets = read_patient_sets(spark, data_dir)
    scored_df = knn.KnnModel.fit(DIAGNOSIS_TASK, datasets.train, k).transform(
        datasets.test
    )
    return scored_df.select(
        "patient_id", "diagnosis", "prediction", "n_voters", "n_votes", "radius"
    )


def approx_nearest_patients(
    spark: SparkSession, data_dir: str, k: int = N_NEIGHBOURS
) -> DataFrame:
    """Find each test patient's approximate nearest neighbours in the training set by searching fewer cells."""
    datasets = read_patient_sets(spark, data_dir)
    train_df = datasets.train.select("patient_id", "diagnosis", *MEASUREMENTS)
    return knn_join(
        datasets.test, train_df, MEASUREMENTS, "patient_id", k, APPROXIMATE_VISIT_SHARE
    ).selectExpr(
        "patient_id",
        "place",
        "neighbour.patient_id AS neighbour_id",
        "neighbour.diagnosis AS neighbour_diagnosis",
        "distance",
    )


def knn_tuning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the number of neighbours by out-of-bag accuracy over the bootstrap resamples."""
    return tune_knn(bootstrap_points(read_patient_sets(spark, data_dir)))


def classify_forest(
    spark: SparkSession,
    data_dir: str,
    n_trees: int = N_TREES,
    mtry: int = MTRY,
    rows_per_tree: int = ROWS_PER_TREE,
) -> DataFrame:
    """Diagnose the test patients with a random forest on the six measurements."""
    datasets = read_patient_sets(spark, data_dir)
    scored_df = fit_forest(datasets.train, n_trees, rows_per_tree, mtry).transform(
        datasets.test
    )
    return scored_df.selectExpr(
        "patient_id",
        "diagnosis",
        "prediction",
        *PROBABILITY_COLUMNS,
        f"{n_trees} AS n_trees",
    )


def forest_tuning_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_trees: int = N_TREES,
    tuning_rows_per_tree: int = TUNING_ROWS_PER_TREE,
) -> DataFrame:
    """Tune `mtry`, the number of features considered per split, by out-of-bag accuracy."""
    points_df = bootstrap_points(read_patient_sets(spark, data_dir))
    return tune_forest(
        points_df, n_trees, tuning_rows_per_tree, OutputFolder(spark, output_dir)
    )


def diagnose_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_trees: int = N_TREES,
    rows_per_tree: int = ROWS_PER_TREE,
) -> DataFrame:
    """Fit and save a random forest, then score new patients, rejecting records with invalid measurements."""
    output = OutputFolder(spark, output_dir)
    model_folder = output.subfolder("forest")
    fit_forest(read_patient_sets(spark, data_dir).train, n_trees, rows_per_tree).save(
        model_folder
    )

    intake_df = with_intake_status(
        materialize(read_table(spark, data_dir, "patient_intake").distinct())
    )
    rejected_df = output.write("refused_intake", intake_df.filter("status <> 'scored'"))
    scored_df = ForestModel.load(model_folder).transform(
        intake_df.filter("status = 'scored'")
    )
    diagnoses_df = scored_df.selectExpr(
        "intake_id", "status", "prediction", "array_max(probabilities) AS confidence"
    )
    return output.write("diagnoses", diagnoses_df).unionByName(
        rejected_df.select("intake_id", "status"), allowMissingColumns=True
    )
