"""Streaming jobs for patient intake and provider opinions.

Each job processes the files added to its input table since its last run with the same
output folder, and returns the updated result. Late-arriving rows are processed like any others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratafit.functions.dates import utc_month
from stratafit.models.softmax import SoftmaxModel
from stratafit.operators.metrics import accuracy_kappa, confusion_matrix
from stratafit.plans.patients.classifiers import PROBABILITY_COLUMNS, with_intake_status
from stratafit.plans.patients.preparation import (
    DIAGNOSES,
    DIAGNOSIS_TASK,
    read_patient_sets,
)
from stratafit.plans.patients.readers import join_opinions_to_diagnoses
from stratafit.sources.tables import read_table, stream_table
from stratafit.storage.tables import OutputFolder
from stratafit.streaming.runner import process_available_batches


def stream_monthly_agreement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track monthly agreement between incoming provider opinions and confirmed diagnoses."""
    output = OutputFolder(spark, output_dir)
    confusion_table = output.table(
        "monthly_confusions",
        merge=lambda pairs: confusion_matrix(pairs, DIAGNOSES, ["month_start"]),
    )
    patients = read_table(spark, data_dir, "patients")

    def update_confusion_counts(readings: DataFrame, batch_no: int) -> None:
        dated_df = readings.filter("read_at IS NOT NULL").withColumn(
            "month_start", utc_month("read_at")
        )
        confusion_table.add_batch(
            batch_no, join_opinions_to_diagnoses(dated_df, patients, "month_start")
        )

    process_available_batches(
        stream_table(spark, data_dir, "patient_readings"),
        output,
        "monthly_confusions",
        update_confusion_counts,
        "reading_id",
    )
    return accuracy_kappa(confusion_table.publish(), DIAGNOSES, ["month_start"])


def stream_diagnose_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming patients with a saved softmax regression model, rejecting invalid measurements.

    The model is fitted and saved on the first run, so all patients are scored by the same model.
    """
    output = OutputFolder(spark, output_dir)
    diagnoses_table = output.table("intake_diagnoses")
    if not output.table("regression").exists():
        SoftmaxModel.fit(DIAGNOSIS_TASK, read_patient_sets(spark, data_dir).train).save(
            output, "regression"
        )
    model = SoftmaxModel.load(output, "regression")

    def score_batch(batch_df: DataFrame, batch_no: int) -> None:
        intake_df = with_intake_status(batch_df)
        scored_df = model.transform(intake_df.filter("status = 'scored'"))
        predictions_df = scored_df.selectExpr(
            "intake_id", "status", "prediction", *PROBABILITY_COLUMNS
        )
        rejected_df = intake_df.filter("status <> 'scored'").select(
            "intake_id", "status"
        )
        diagnoses_table.add_batch(
            batch_no, predictions_df.unionByName(rejected_df, allowMissingColumns=True)
        )

    process_available_batches(
        stream_table(spark, data_dir, "patient_intake"),
        output,
        "intake_diagnoses",
        score_batch,
        "intake_id",
    )
    return diagnoses_table.read()
