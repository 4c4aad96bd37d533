"""Patient data cleaning, train/test splitting and bootstrap resampling."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafit.functions.numbers import is_finite
from stratafit.functions.sql import format_string_literals
from stratafit.models.task import ClassificationTask
from stratafit.operators.imputation import impute_mean
from stratafit.operators.sampling import RESAMPLES, bootstrap_weights, split_stratified
from stratafit.sources.tables import MEASUREMENTS, read_table
from stratafit.storage.tables import OutputFolder

# The valid diagnosis labels, the healthy label, and the degree_spondylolisthesis threshold at or
# above which a value is treated as a data entry error.
DIAGNOSES = ("Hernia", "Normal", "Spondylolisthesis")
HEALTHY = "Normal"
DEGREE_LIMIT = 400

DIAGNOSIS_TASK = ClassificationTask(MEASUREMENTS, "diagnosis", DIAGNOSES)
IS_PLAUSIBLE = f"degree_spondylolisthesis < {DEGREE_LIMIT}"
IS_DIAGNOSED = f"diagnosis IN ({format_string_literals(DIAGNOSES)})"


@dataclass(frozen=True)
class PatientSets:
    """Cleaned patients labelled with `set_name`, and the sort columns that order them deterministically."""

    rows: DataFrame
    order: tuple[str, ...]

    @property
    def train(self) -> DataFrame:
        """The training set, used to fit and tune models."""
        return self.rows.filter("set_name = 'train'")

    @property
    def test(self) -> DataFrame:
        """The test set, used to compare models."""
        return self.rows.filter("set_name = 'test'")

    def resampled(self, n_resamples: int = RESAMPLES) -> DataFrame:
        """Return the training set with bootstrap `weights`."""
        return bootstrap_weights(self.train, self.order, n_resamples)


def measurement_reject_reason() -> Column:
    """Return the rejection reason for a row's measurements: `incomplete`, `outlier`, or null if valid."""
    return F.when(~is_finite(*MEASUREMENTS), "incomplete").when(
        ~F.expr(IS_PLAUSIBLE), "outlier"
    )


def clean_patients(patients: DataFrame) -> DataFrame:
    """Keep patients with six valid measurements and a diagnosis that exactly matches a known label."""
    return patients.filter(f"{IS_PLAUSIBLE} AND {IS_DIAGNOSED}").filter(
        is_finite(*MEASUREMENTS)
    )


def dropped_patients(patients: DataFrame) -> DataFrame:
    """Return the patients that `clean_patients` filters out, with the rejection `reason`."""
    bad_label = F.expr(
        f"CASE WHEN NOT coalesce({IS_DIAGNOSED}, false) THEN 'bad_diagnosis' END"
    )
    return patients.withColumn(
        "reason", F.coalesce(measurement_reject_reason(), bad_label)
    ).filter("reason IS NOT NULL")


def split_patients(
    patients: DataFrame,
    output: OutputFolder,
    order_by: tuple[str, ...] = ("patient_id",),
) -> PatientSets:
    """Clean the patient data, hold out a 10% test set stratified by diagnosis, and write both sets."""

    def build_split() -> DataFrame:
        split = split_stratified(
            clean_patients(patients), "diagnosis", "patient_id", salt="test"
        )
        return split.selectExpr(
            "* EXCEPT (held_out)", "if(held_out, 'test', 'train') AS set_name"
        )

    return PatientSets(
        output.stage("patient_sets", build_split, partition_by=["set_name"]), order_by
    )


def read_patient_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> PatientSets:
    """Build the train and test sets from the `patients` table in `data_dir`."""
    return split_patients(
        read_table(spark, data_dir, "patients"), OutputFolder(spark, output_dir)
    )


def patient_cleaning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid patient records with a reason, and label-encode the remaining diagnoses as 1 to 3."""
    patients = read_table(spark, data_dir, "patients")
    output = OutputFolder(spark, output_dir)
    output.write("dropped_patients", dropped_patients(patients))
    class_code = f"int(array_position(array({format_string_literals(DIAGNOSES)}), diagnosis)) AS class_code"
    return output.write(
        "clean_patients", clean_patients(patients).selectExpr("*", class_code)
    )


def patient_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Hold out an exact, deterministic 10% test set, stratified by diagnosis."""
    return read_patient_sets(spark, data_dir, output_dir).rows.select(
        "patient_id", "diagnosis", "set_name"
    )


def patient_bootstrap(
    spark: SparkSession, data_dir: str, n_resamples: int = RESAMPLES
) -> DataFrame:
    """Draw deterministic bootstrap resamples of the training set and flag their out-of-bag rows."""
    resampled = read_patient_sets(spark, data_dir).resampled(n_resamples)
    return resampled.selectExpr(
        "patient_id", "posexplode(weights) AS (i, weight)"
    ).selectExpr(
        "i + 1 AS resample",
        "patient_id",
        "int(weight) AS weight",
        "weight = 0 AS out_of_bag",
    )


def patient_mean_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measurements with the column mean, and count the missing values per patient."""
    patients = read_table(spark, data_dir, "patients")
    n_missing = sum((~is_finite(name)).cast("int") for name in MEASUREMENTS)
    return impute_mean(
        patients.select("patient_id", *MEASUREMENTS, n_missing.alias("n_missing")),
        MEASUREMENTS,
    )
