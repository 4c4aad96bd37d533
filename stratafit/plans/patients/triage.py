"""Conformal triage: skip provider review of clear cases, with a bounded risk of excluding the true diagnosis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratafit.models.conformal import CandidateSets
from stratafit.models.forest import N_TREES, ROWS_PER_TREE
from stratafit.plans.patients.classifiers import PROBABILITY_COLUMNS, fit_forest
from stratafit.plans.patients.preparation import (
    DIAGNOSIS_TASK,
    measurement_reject_reason,
    read_patient_sets,
)
from stratafit.session import get_shuffle_parallelism
from stratafit.sources.tables import MEASUREMENTS, read_table
from stratafit.storage.scratch import materialize
from stratafit.storage.tables import OutputFolder

MISCOVERAGE_RATE = 0.1


def diagnosis_triage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    risk: float = MISCOVERAGE_RATE,
    n_trees: int = N_TREES,
    rows_per_tree: int = ROWS_PER_TREE,
) -> DataFrame:
    """Predict each case's candidate diagnoses with a random forest, and queue ambiguous new cases for review.

    Each case is scored out-of-bag, by the trees not trained on it. Thresholds are calibrated on the training
    set so that `candidates` omits the true label for a fraction of about `risk` of each class. A case is
    `settled` if it has exactly one candidate. Writes `triage_audit` (each threshold with its settled and
    miscoverage rates on the test set) and `provider_queue` (unsettled new patients with their measurements).
    """
    sets = read_patient_sets(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    intake = read_table(spark, data_dir, "patient_intake").filter(
        measurement_reject_reason().isNull()
    )
    new_cases = intake.selectExpr(
        "'intake' AS set_name", "intake_id AS case_id", *MEASUREMENTS
    ).distinct()
    cases = sets.rows.selectExpr("*", "patient_id AS case_id").unionByName(
        new_cases, allowMissingColumns=True
    )
    forest = fit_forest(sets.train, n_trees, rows_per_tree)
    scored = materialize(
        forest.transform(
            cases.repartition(get_shuffle_parallelism(spark), "case_id"),
            unseen_by="patient_id",
        )
    )

    conformal_model = CandidateSets.fit(
        DIAGNOSIS_TASK, scored.filter("set_name = 'train'"), risk
    )
    triaged = conformal_model.transform(scored)
    output.write(
        "triage_audit",
        conformal_model.audit(triaged.filter("set_name = 'test'")).coalesce(1),
    )
    prediction_columns = (
        *PROBABILITY_COLUMNS,
        "array_join(candidates, '|') AS candidates",
    )
    unsettled = triaged.filter("set_name = 'intake' AND NOT settled")
    output.write(
        "provider_queue",
        unsettled.selectExpr(
            "case_id AS intake_id", *MEASUREMENTS, *prediction_columns
        ),
    )
    return triaged.selectExpr(
        "set_name",
        "case_id",
        "diagnosis",
        *prediction_columns,
        "settled",
        f"{n_trees} AS n_trees",
    )
