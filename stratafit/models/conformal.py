"""Prediction sets with a bounded miscoverage rate for every class.

This is class-conditional conformal prediction: a class is included unless its probability is lower
than it was for nearly all calibration rows of that class. The guarantee holds for any classifier,
provided that the calibration rows were held out from the model that scored them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafit.functions.sql import double, quoted, text, format_string_literals
from stratafit.models.task import ClassificationTask
from stratafit.operators.ranking import with_running_totals
from stratafit.session import create_local_dataframe


@dataclass(frozen=True)
class CandidateSets:
    """Per-class minimum probabilities for inclusion in the prediction set."""

    task: ClassificationTask
    thresholds: tuple[float, ...]

    @classmethod
    def fit(
        cls, task: ClassificationTask, scored_df: DataFrame, risk: float
    ) -> CandidateSets:
        """Calibrate thresholds on labelled rows, ignoring those without `probabilities`.

        A class's threshold is the kth smallest true-class probability among its n rows, with
        k = floor((n + 1) * risk). The threshold is 0 when k is 0.
        """
        if not 0 <= risk < 1:
            raise ValueError(f"The risk must be at least 0 and below 1, not {risk}.")
        class_no_sql = f"int(array_position(array({format_string_literals(task.classes)}), {quoted(task.label)})) - 1"
        true_class_df = scored_df.selectExpr(
            f"{class_no_sql} AS class_no", f"get(probabilities, {class_no_sql}) AS p"
        ).dropna()
        ranked_df = with_running_totals(
            true_class_df.groupBy("class_no", "p").agg(F.expr("count(*) AS n")),
            "class_no",
            "p",
            ["n"],
        )
        k = f"floor((n_total + 1) * {risk:.15f})"
        thresholds = dict(
            ranked_df.filter(f"{k} BETWEEN n_so_far - n + 1 AND n_so_far")
            .select("class_no", "p")
            .collect()
        )
        return cls(
            task,
            tuple(
                thresholds.get(class_no, 0.0) for class_no in range(len(task.classes))
            ),
        )

    def transform(self, scored_df: DataFrame) -> DataFrame:
        """Add `candidates` in class order (empty without probabilities) and `settled`, which flags singleton sets."""
        candidates_sql = ", ".join(
            f"if(probabilities[{i}] >= {double(threshold)}, {text(name)}, NULL)"
            for i, (name, threshold) in enumerate(
                zip(self.task.classes, self.thresholds)
            )
        )
        candidates_df = scored_df.withColumn(
            "candidates", F.expr(f"array_compact(array({candidates_sql}))")
        )
        return candidates_df.withColumn("settled", F.size("candidates") == 1)

    def audit(self, labelled_df: DataFrame) -> DataFrame:
        """Return each class's `threshold`, `n_rows`, singleton rate and miscoverage rate for transformed rows."""
        label = quoted(self.task.label)
        metrics_df = labelled_df.groupBy(label).agg(
            F.expr("count(*) AS n_rows"),
            F.expr("avg(int(settled)) AS settled_share"),
            F.expr(
                f"avg(int(NOT array_contains(candidates, {label}))) AS missed_share"
            ),
        )
        thresholds = zip(self.task.classes, self.thresholds)
        thresholds_df = create_local_dataframe(
            labelled_df.sparkSession, thresholds, f"{label} string, threshold double"
        )
        return thresholds_df.join(metrics_df, self.task.label, "left").fillna(
            0, ["n_rows"]
        )
