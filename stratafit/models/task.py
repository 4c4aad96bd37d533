"""Classification task definition and training data preparation shared by the classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stratafit.functions.numbers import is_finite
from stratafit.functions.sql import quoted, format_string_literals

TASK_SCHEMA = "features array<string>, label string, classes array<string>"
TRIALS_SCHEMA = (
    "resample bigint, setting bigint, predicted bigint, actual bigint, n bigint"
)


@dataclass(frozen=True)
class ClassificationTask:
    """Numeric feature columns, a label column and its classes. Ties go to the class listed first."""

    features: tuple[str, ...]
    label: str
    classes: tuple[str, ...]

    @classmethod
    def from_row(cls, row: Row) -> ClassificationTask:
        """Deserialize the task from a saved model's row."""
        return cls(tuple(row.features), row.label, tuple(row.classes))

    @property
    def feature_schema(self) -> str:
        """The schema of the feature columns as a DDL string."""
        return ", ".join(f"{quoted(name)} double" for name in self.features)

    def class_name(self, index_expr: str) -> str:
        """Return a SQL expression that maps a zero-based class index to its name."""
        return f"get(array({format_string_literals(self.classes)}), int({index_expr}))"

    def most_probable(self, scores_expr: str) -> str:
        """Return a SQL expression for the name of the class with the highest value in a score array."""
        return self.class_name(
            f"array_position({scores_expr}, array_max({scores_expr})) - 1"
        )

    def examples(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select the features, `class_no` and `extra_cols` from rows with finite features and a known class."""
        index_expr = f"array_position(array({format_string_literals(self.classes)}), {quoted(self.label)}) - 1"
        encoded_df = df.selectExpr(
            *self._doubles, f"{index_expr} AS class_no", *extra_cols
        )
        return encoded_df.filter(is_finite(*self.features)).filter("class_no >= 0")

    def weighted_points(self, df: DataFrame) -> DataFrame:
        """Deduplicate examples, storing each one's row count in a single-element `weights` array."""
        return (
            self.examples(df)
            .groupBy(*self.features, "class_no")
            .agg(F.expr("array(count(*)) AS weights"))
        )

    def resampled_points(self, df: DataFrame, n_resamples: int) -> DataFrame:
        """Deduplicate examples, summing their `weights` and counting `out_of_bag` rows per resample."""
        weight_exprs = ", ".join(f"sum(weights[{i}])" for i in range(n_resamples))
        oob_exprs = ", ".join(f"count_if(weights[{i}] = 0)" for i in range(n_resamples))
        grouped = self.examples(df, "weights").groupBy(*self.features, "class_no")
        return grouped.agg(
            F.expr(f"array({weight_exprs}) AS weights"),
            F.expr(f"array({oob_exprs}) AS out_of_bag"),
        )

    def distinct_queries(self, df: DataFrame) -> DataFrame:
        """Return the distinct finite feature vectors of the rows to classify."""
        return (
            df.selectExpr(*self._doubles).filter(is_finite(*self.features)).distinct()
        )

    def trial_pairs(self, counts_df: DataFrame, param_name: str) -> DataFrame:
        """Convert the output of `compute_confusion_counts` to predicted and actual class names for the metrics."""
        return counts_df.selectExpr(
            "int(resample + 1) AS resample",
            f"int(setting) AS {quoted(param_name)}",
            f"{self.class_name('predicted')} AS predicted",
            f"{self.class_name('actual')} AS actual",
            "n",
        )

    @property
    def _doubles(self) -> list[str]:
        return [f"double({name}) AS {name}" for name in map(quoted, self.features)]


def compute_confusion_counts(
    resample: int,
    param_values: Sequence[int],
    predicted: np.ndarray,
    actual: np.ndarray,
    row_counts: np.ndarray,
    n_classes: int,
) -> pa.Table:
    """Aggregate a task's out-of-bag predictions, one column per hyperparameter value, into confusion counts."""
    shape = (len(param_values), n_classes, n_classes)
    flat_idx = np.ravel_multi_index(
        (np.arange(len(param_values)), predicted, actual[:, None]), shape
    )
    counts = np.bincount(
        flat_idx.ravel(), row_counts.repeat(len(param_values)), np.prod(shape)
    )
    param_idx, predicted_idx, actual_idx = np.unravel_index(
        np.arange(len(counts)), shape
    )
    return pa.table(
        {
            "resample": np.full(len(counts), resample),
            "setting": np.asarray(param_values)[param_idx],
            "predicted": predicted_idx,
            "actual": actual_idx,
            "n": counts.astype(np.int64),
        }
    )
