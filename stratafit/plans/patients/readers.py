"""Agreement metrics between provider opinions and confirmed diagnoses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratafit.functions.sql import format_string_literals
from stratafit.operators.joins import estimate_key_frequencies, lookup_join
from stratafit.operators.metrics import (
    accuracy_kappa,
    to_prediction_pairs,
    class_errors,
    confusion_matrix,
)
from stratafit.plans.patients.preparation import DIAGNOSES, IS_DIAGNOSED
from stratafit.sources.tables import read_table


def join_opinions_to_diagnoses(
    readings: DataFrame,
    patients: DataFrame,
    group_column: str,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join each distinct reading's opinion to its patient's diagnosis, keeping pairs where both are valid labels."""
    opinions = readings.filter(f"opinion IN ({format_string_literals(DIAGNOSES)})")
    diagnoses = patients.filter(IS_DIAGNOSED).select("patient_id", "diagnosis")
    return to_prediction_pairs(
        lookup_join(opinions, diagnoses, "patient_id", "inner", key_counts),
        "opinion",
        "diagnosis",
        [group_column],
    )


def reader_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's confusion matrix against the confirmed diagnoses, including zero-count cells."""
    matrix = confusion_matrix(_read_pairs(spark, data_dir), DIAGNOSES, ["reader_id"])
    return matrix.withColumnsRenamed({"predicted": "opinion", "actual": "diagnosis"})


def reader_accuracy_kappa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's accuracy and Cohen's kappa against the confirmed diagnoses."""
    return accuracy_kappa(_read_pairs(spark, data_dir), DIAGNOSES, ["reader_id"])


def reading_class_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true positives, false positives and false negatives per diagnosis across all providers."""
    return class_errors(_read_pairs(spark, data_dir), DIAGNOSES)


def _read_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    readings, patients = (
        read_table(spark, data_dir, name) for name in ("patient_readings", "patients")
    )
    key_counts = estimate_key_frequencies(readings, ["patient_id"])
    return join_opinions_to_diagnoses(
        readings.drop("read_at").distinct(), patients, "reader_id", key_counts
    )
