"""Unregularized multinomial logistic regression, fitted by Newton's method.

Each iteration is one Spark pass that aggregates the loss, gradient and Hessian. With a few dozen
coefficients, the fit converges to the maximum likelihood in about ten passes, far fewer than a
first-order solver needs. Scoring is a plain column expression, so it also works on streaming DataFrames.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafit.functions.numbers import is_finite
from stratafit.functions.sql import double, quoted
from stratafit.models.task import TASK_SCHEMA, ClassificationTask
from stratafit.operators.cells import columns_to_matrix
from stratafit.session import create_local_dataframe
from stratafit.storage.tables import OutputFolder

MAX_ITERATIONS = 100
# The fit converges when the predicted decrease in mean log loss is below TOLERANCE and the gradient per
# interquartile range of every feature is within GRADIENT_TOLERANCE. The first check alone could stop too
# early: an extreme outlier dominates the Hessian and keeps all steps tiny until its row is fitted.
TOLERANCE = 1e-10
GRADIENT_TOLERANCE = 1e-5
# Loss increases up to this size are floating-point noise from a different summation order.
ROUNDING_TOLERANCE = 1e-13
# Directions with a Hessian eigenvalue below this fraction of the largest are treated as collinear.
COLLINEARITY_TOLERANCE = 1e-10
# The intercept of a class without training rows. Its probability underflows to exactly 0.
ABSENT_CLASS_INTERCEPT = -1000.0


class _LossDerivatives(NamedTuple):
    loss: float
    gradient: np.ndarray
    hessian: np.ndarray


@dataclass(frozen=True)
class SoftmaxModel:
    """An intercept and one coefficient per unscaled feature for each class; the first class has logit 0.

    If the training set is empty, the coefficients and loss are None and every prediction is null.
    """

    task: ClassificationTask
    coefficients: list[list[float | None]]
    log_loss: float | None
    n_train: int

    @classmethod
    def fit(
        cls,
        task: ClassificationTask,
        train_df: DataFrame,
        max_iterations: int = MAX_ITERATIONS,
    ) -> SoftmaxModel:
        """Fit on a DataFrame that is cheap to rescan, such as a materialized table. Warn if it does not converge."""
        examples_df = task.examples(train_df)
        feature_cols = list(map(quoted, task.features))
        # Features are centred on their median and scaled by their range, during fitting only.
        stats_exprs = (
            f"struct(percentile_approx({name}, array(0, 0.25, 0.5, 0.75, 1), 100), "
            f"min_by(class_no, {name}), max_by(class_no, {name}))"
            for name in feature_cols
        )
        [(n_train, observed_classes, *feature_stats)] = examples_df.selectExpr(
            "count(*)", "sort_array(collect_set(class_no))", *stats_exprs
        ).collect()
        if not n_train:
            return cls(
                task, [[None] * (1 + len(feature_cols)) for _ in task.classes], None, 0
            )
        quantiles, class_at_min, class_at_max = map(np.array, zip(*feature_stats))
        minimum, q1, median, q3, maximum = quantiles.T
        scale = np.where(maximum > minimum, maximum - minimum, 1)
        scaled_iqr = np.where(q3 > q1, (q3 - q1) / scale, 1)
        # Use the class of each feature's most extreme row as its reference class. This confines an
        # outlier's large curvature to individual coefficients, so it cannot swamp that of the others.
        reference_classes = np.where(
            maximum - median > median - minimum, class_at_max, class_at_min
        )
        is_free = np.array(observed_classes)[:, None] != [
            observed_classes[0],
            *reference_classes,
        ]

        design_df = examples_df.selectExpr(
            f"array_position(array({', '.join(map(str, observed_classes))}), class_no) - 1 AS class_no",
            "double(1) AS x0",
            *(
                f"({name} - {double(col_median)}) / {double(col_scale)} AS x{i}"
                for i, (name, col_median, col_scale) in enumerate(
                    zip(feature_cols, median.tolist(), scale.tolist()), 1
                )
            ),
        )
        fitted, loss = _minimize(
            design_df, is_free, np.append(1, scaled_iqr), n_train, max_iterations
        )
        fitted -= fitted[0].copy()
        coefficients = np.zeros((len(task.classes), 1 + len(feature_cols)))
        coefficients[:, 0] = ABSENT_CLASS_INTERCEPT
        coefficients[observed_classes, 1:] = fitted[:, 1:] / scale
        coefficients[observed_classes, 0] = (
            fitted[:, 0] - coefficients[observed_classes, 1:] @ median
        )
        return cls(task, (coefficients - coefficients[0]).tolist(), loss, n_train)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `probabilities` (in class order) and `prediction`. Both are null if any feature is not finite."""
        inputs = ["1", *map(quoted, self.task.features)]
        logit_cols = [f"_score{i}" for i in range(len(self.task.classes))]
        logit_exprs = (
            " + ".join(
                f"{double(weight)} * {name}" for weight, name in zip(weights, inputs)
            )
            for weights in self.coefficients
        )
        # Computing the softmax from logit differences keeps it correct even when exp() overflows.
        softmax_exprs = (
            f"1 / ({' + '.join(f'exp({other} - {logit})' for other in logit_cols)})"
            for logit in logit_cols
        )
        probabilities = F.when(
            is_finite(*self.task.features), F.expr(f"array({', '.join(softmax_exprs)})")
        )
        return (
            df.selectExpr(
                "*",
                *(f"{expr} AS {name}" for expr, name in zip(logit_exprs, logit_cols)),
            )
            .withColumn("probabilities", probabilities)
            .selectExpr(
                f"* EXCEPT ({', '.join(logit_cols)})",
                f"{self.task.most_probable('probabilities')} AS prediction",
            )
        )

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per class and `term` (`intercept` or a feature), omitting the first class."""
        terms = ("intercept", *self.task.features)
        rows = [
            (class_name, term, coefficient, self.log_loss, self.n_train)
            for class_name, coefficients in zip(
                self.task.classes[1:], self.coefficients[1:]
            )
            for term, coefficient in zip(terms, coefficients)
        ]
        columns_ddl = "term string, coefficient double, log_loss double, n_train bigint"
        return create_local_dataframe(
            spark, rows, f"{quoted(self.task.label)} string, {columns_ddl}"
        )

    def save(self, folder: OutputFolder, name: str) -> None:
        """Write the model, including its feature and class names, as a single-row table."""
        row = (*astuple(self.task), self.coefficients, self.log_loss, self.n_train)
        schema = f"{TASK_SCHEMA}, coefficients array<array<double>>, log_loss double, n_train bigint"
        folder.write(name, create_local_dataframe(folder.spark, [row], schema))

    @classmethod
    def load(cls, folder: OutputFolder, name: str) -> SoftmaxModel:
        """Read a saved model."""
        [row] = folder.read(name).collect()
        return cls(
            ClassificationTask.from_row(row),
            row.coefficients,
            row.log_loss,
            row.n_train,
        )


def _minimize(
    design_df: DataFrame,
    is_free: np.ndarray,
    iqr: np.ndarray,
    n_rows: int,
    max_iterations: int,
) -> tuple[np.ndarray, float]:
    """Run Newton's method on the free coefficients, starting at zero and halving any step that increases the loss.

    `iqr` is the interquartile range of each input.
    """
    coefficients = np.zeros(is_free.shape)
    if not is_free.any():
        return coefficients, 0.0
    gradient_tolerance = (
        GRADIENT_TOLERANCE * np.broadcast_to(iqr, is_free.shape)[is_free]
    )
    objective = _evaluate_loss(design_df, coefficients, is_free, n_rows)
    damping = 1.0
    for _ in range(max_iterations):
        # Scale the Hessian to a unit diagonal so a feature with extreme outliers is not treated as collinear.
        scale = np.sqrt(np.maximum(objective.hessian.diagonal(), np.finfo(float).tiny))
        inverse = np.linalg.pinv(
            objective.hessian / np.outer(scale, scale),
            COLLINEARITY_TOLERANCE,
            hermitian=True,
        )
        step = (inverse @ (objective.gradient / scale)) / scale
        if (
            step @ objective.gradient < TOLERANCE
            and (np.abs(objective.gradient) <= gradient_tolerance).all()
        ):
            return coefficients, objective.loss
        candidate = coefficients.copy()
        candidate[is_free] -= damping * step
        candidate_objective = _evaluate_loss(design_df, candidate, is_free, n_rows)
        if candidate_objective.loss <= objective.loss + ROUNDING_TOLERANCE:
            coefficients = candidate
            objective = candidate_objective
            damping = 1.0
        else:
            damping /= 2
    warnings.warn(
        f"The regression has not converged after {max_iterations} steps.",
        RuntimeWarning,
        stacklevel=3,
    )
    return coefficients, objective.loss


def _evaluate_loss(
    design_df: DataFrame, coefficients: np.ndarray, is_free: np.ndarray, n_rows: int
) -> _LossDerivatives:
    """Compute the mean log loss and its derivatives with respect to the free coefficients in one pass."""
    input_cols = design_df.columns[1:]
    n_params = coefficients.size
    free_idx = np.flatnonzero(is_free)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + n_params + n_params * n_params)
        for batch in batches:
            sums += _batch_loss_derivatives(
                columns_to_matrix(batch, input_cols),
                batch["class_no"].to_numpy(),
                coefficients,
            )
        yield pa.record_batch({"position": np.arange(len(sums)), "value": sums})

    totals_df = (
        design_df.mapInArrow(sum_partition, "position bigint, value double")
        .groupBy("position")
        .sum("value")
    )
    means = np.array([value for _, value in sorted(totals_df.collect())]) / n_rows
    return _LossDerivatives(
        float(means[0]),
        means[1 + free_idx],
        means[1 + n_params :].reshape(n_params, n_params)[np.ix_(free_idx, free_idx)],
    )


def _batch_loss_derivatives(
    inputs: np.ndarray, class_no: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    logits = inputs @ coefficients.T
    classes = range(len(coefficients))
    logits -= logits.max(axis=1, keepdims=True)
    log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    probs = np.exp(log_probs)
    is_actual = class_no[:, None] == classes
    # Sum the other classes' probabilities, because 1 - p would round to zero much sooner.
    complements = probs @ (1 - np.eye(len(classes)))
    gradient = np.where(is_actual, -complements, probs).T @ inputs
    curvatures = [
        [probs[:, a] * (complements[:, a] if a == b else -probs[:, b]) for b in classes]
        for a in classes
    ]
    hessian = np.block(
        [[(inputs.T * weights) @ inputs for weights in row] for row in curvatures]
    )
    return np.concatenate(
        [[-log_probs[is_actual].sum()], gradient.ravel(), hessian.ravel()]
    )
