"""Data profiling for the patient table, including the tables behind its data quality plots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafit.operators import profiling
from stratafit.operators.ranking import factor_levels, rank_frequencies
from stratafit.operators.separation import class_separation
from stratafit.operators.sketches import approximate_quartiles
from stratafit.plans.patients.preparation import (
    DIAGNOSES,
    IS_DIAGNOSED,
    IS_PLAUSIBLE,
    read_patient_sets,
)
from stratafit.sources.tables import MEASUREMENTS, read_table
from stratafit.storage.tables import OutputFolder

# The scatter matrix covers the five pelvis and spine measurements and excludes degree_spondylolisthesis.
SCATTER_MEASUREMENTS = MEASUREMENTS[:5]

_ID_COLUMNS = ("patient_id", "diagnosis")


def box_statistics(patients: DataFrame) -> DataFrame:
    """Compute box-plot statistics per measurement, before (`raw`) and after (`filtered`) the outlier filter."""
    return profiling.box_statistics(
        patients, MEASUREMENTS, {"raw": "true", "filtered": IS_PLAUSIBLE}
    )


def class_sizes(patients: DataFrame) -> DataFrame:
    """Return the patient count `n` for each diagnosis."""
    return patients.groupBy("diagnosis").agg(F.expr("count(*) AS n"))


def scatter_cells(patients: DataFrame) -> DataFrame:
    """Compute bin counts per diagnosis for every pair of scatter measurements."""
    return profiling.scatter_cells(patients, SCATTER_MEASUREMENTS, "diagnosis")


def parallel_coordinates(patients: DataFrame) -> DataFrame:
    """Return one row per patient and measurement, min-max scaled to [0, 1]."""
    scaled = profiling.parallel_coordinates(patients, _ID_COLUMNS, MEASUREMENTS)
    return scaled.select("patient_id", "variable", "axis_no", "diagnosis", "scaled")


def diagnosis_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every diagnosis label with its code and frequency, showing the mode and any misspellings."""
    levels = factor_levels(read_table(spark, data_dir, "patients"), "diagnosis")
    return rank_frequencies(levels, "diagnosis", "n")


def patient_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the patient table from one column per measurement to one row per measurement."""
    melted = profiling.melt(
        read_table(spark, data_dir, "patients"), _ID_COLUMNS, MEASUREMENTS
    )
    return melted.select("patient_id", "variable", "diagnosis", "measured")


def patient_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the patient table: each column's type, null count and distinct count."""
    return profiling.profile_schema(read_table(spark, data_dir, "patients"))


def patient_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute summary statistics for each measurement in the training set, and write the class sizes."""
    train = read_patient_sets(spark, data_dir).train
    OutputFolder(spark, output_dir).write("class_sizes", class_sizes(train))
    return profiling.summarise_columns(train, MEASUREMENTS)


def patient_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of every measurement before and after the outlier filter."""
    return box_statistics(read_table(spark, data_dir, "patients"))


def patient_outlier_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """List individual measurements outside the box-plot fences, which are likely data entry errors."""
    outliers = profiling.find_outliers(
        read_table(spark, data_dir, "patients"), _ID_COLUMNS, MEASUREMENTS
    )
    return outliers.select(
        "patient_id", "variable", "diagnosis", "measured", "side", "fence"
    )


def patient_scatter_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training set's scatter-plot matrix as bin counts per diagnosis."""
    return scatter_cells(read_patient_sets(spark, data_dir).train)


def patient_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations per diagnosis on the training set to identify redundant measurements."""
    return profiling.correlations(
        read_patient_sets(spark, data_dir).train, MEASUREMENTS, "diagnosis"
    )


def measurement_class_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measurement's AUC, KS statistic and best threshold for every pair of diagnoses."""
    return class_separation(
        read_patient_sets(spark, data_dir).train, MEASUREMENTS, "diagnosis", DIAGNOSES
    )


def patient_parallel_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the training set's measurements for a parallel-coordinates plot."""
    return parallel_coordinates(read_patient_sets(spark, data_dir).train)


def approx_patient_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of every measurement per diagnosis in a single pass."""
    diagnosed = read_table(spark, data_dir, "patients").filter(IS_DIAGNOSED)
    return approximate_quartiles(diagnosed, ["diagnosis"], MEASUREMENTS)
