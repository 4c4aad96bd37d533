"""Evaluation metrics: squared error for regression and confusion counts for classification.

The classification metrics take *pairs*: rows of `predicted`, `actual` and a count `n`. Individual predictions,
partial counts and full confusion matrices all share that schema, so they can be unioned and aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratafit.functions.sql import quoted, text
from stratafit.operators.ranking import mark_best
from stratafit.session import create_local_dataframe


def strict_rmse(label_col: str, prediction_col: str) -> Column:
    """Return an aggregate expression for the root mean squared error; null if any prediction is missing."""
    return F.expr(_strict_rmse_sql(label_col, prediction_col))


def error_report(
    scored_df: DataFrame, label_col: str, prediction_cols: Sequence[str]
) -> DataFrame:
    """Compute error metrics in a single pass, with one row per prediction column, identified by `model`.

    `rmse_scored` covers the rows that have a prediction. `rmse` is null unless all rows have one, so
    that a model cannot improve its score by skipping hard rows.
    """
    model_structs = ", ".join(
        f"""named_struct(
            'model', {text(name)}, 'n_rows', count(*), 'n_missing', count(*) - count({quoted(name)}),
            'rmse', {_strict_rmse_sql(label_col, name)}, 'rmse_scored', {_rmse_sql(label_col, name)})"""
        for name in prediction_cols
    )
    return scored_df.selectExpr(f"array({model_structs}) AS models").selectExpr(
        "inline(models)"
    )


def to_prediction_pairs(
    df: DataFrame, prediction_col: str, label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Convert individual predictions to the pairs schema that the classification metrics expect."""
    return df.selectExpr(
        *map(quoted, by),
        f"{quoted(prediction_col)} AS predicted",
        f"{quoted(label_col)} AS actual",
        "1L AS n",
    )


def confusion_matrix(
    pairs: DataFrame, classes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the count `n` for every combination of `predicted` and `actual` class per group, including zeros."""
    cell_structs = ", ".join(
        f"named_struct('predicted', {predicted}, 'actual', {actual}, "
        f"'n', {_count_if_sql(f'predicted = {predicted} AND actual = {actual}')})"
        for predicted, actual in product(map(text, classes), repeat=2)
    )
    counts = pairs.groupBy(*by).agg(F.expr(f"array({cell_structs}) AS cells"))
    return counts.selectExpr(*map(quoted, by), "inline(cells)")


def accuracy_kappa(
    pairs: DataFrame, classes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's size `n`, `accuracy` and Cohen's `kappa`, which is null if chance agreement is 1."""
    chance_agreement = " + ".join(
        f"{_fraction_if_sql(f'predicted = {name}')} * {_fraction_if_sql(f'actual = {name}')}"
        for name in map(text, classes)
    )
    return (
        pairs.groupBy(*by)
        .agg(
            F.expr("coalesce(sum(n), 0) AS n_pairs"),
            F.expr(f"{_fraction_if_sql('predicted = actual')} AS accuracy"),
            F.expr(f"{chance_agreement} AS by_chance"),
        )
        .selectExpr(
            *map(quoted, by),
            "n_pairs AS n",
            "accuracy",
            "try_divide(accuracy - by_chance, 1 - by_chance) AS kappa",
        )
    )


def class_errors(
    pairs: DataFrame, classes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return per-class true positive, false positive and false negative counts, with recall and precision."""
    class_structs = ", ".join(
        f"""named_struct('class_name', {name},
            'n_correct', {_count_if_sql(f"predicted = {name} AND actual = {name}")},
            'n_false_positive', {_count_if_sql(f"predicted = {name} AND NOT actual <=> {name}")},
            'n_missed', {_count_if_sql(f"actual = {name} AND NOT predicted <=> {name}")})"""
        for name in map(text, classes)
    )
    return (
        pairs.groupBy(*by)
        .agg(F.expr(f"array({class_structs}) AS classes"))
        .selectExpr(*map(quoted, by), "inline(classes)")
        .selectExpr(
            "*",
            "try_divide(n_correct, n_correct + n_missed) AS sensitivity",
            "try_divide(n_correct, n_correct + n_false_positive) AS predictive_value",
        )
    )


def tuning_curve(
    scores: DataFrame, parameter: str, values: Sequence[int], prefer_larger: bool
) -> DataFrame:
    """Summarise `accuracy_kappa` across resamples for each hyperparameter value, and flag the best value."""
    param_grid = create_local_dataframe(
        scores.sparkSession, [(value, 0) for value in values], "value int, n bigint"
    )
    curve = (
        scores.unionByName(param_grid.toDF(parameter, "n"), allowMissingColumns=True)
        .groupBy(parameter)
        .agg(
            F.expr("avg(accuracy) AS accuracy_mean"),
            F.expr("stddev_samp(accuracy) AS accuracy_sd"),
            F.expr("avg(kappa) AS kappa_mean"),
            F.expr("stddev_samp(kappa) AS kappa_sd"),
            F.expr("sum(n) AS n_evaluated"),
        )
    )
    return mark_best(
        curve, parameter, "accuracy_mean", maximize=True, prefer_larger=prefer_larger
    )


def _rmse_sql(label_col: str, prediction_col: str) -> str:
    error = f"({quoted(label_col)} - {quoted(prediction_col)})"
    return f"sqrt(avg({error} * {error}))"


def _strict_rmse_sql(label_col: str, prediction_col: str) -> str:
    return f"CASE WHEN count({quoted(prediction_col)}) = count(*) THEN {_rmse_sql(label_col, prediction_col)} END"


def _count_if_sql(condition: str) -> str:
    return f"coalesce(sum(if({condition}, n, 0)), 0)"


def _fraction_if_sql(condition: str) -> str:
    return f"try_divide({_count_if_sql(condition)}, sum(n))"
