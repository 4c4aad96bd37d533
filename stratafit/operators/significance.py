"""Paired significance tests between models, using cluster-robust standard errors."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafit.functions.sql import double, quoted
from stratafit.session import create_local_dataframe, get_shuffle_parallelism
from stratafit.storage.scratch import materialize

# Two-sided 95% normal critical value, and the decimal places beyond which differences are rounding noise.
CRITICAL_VALUE = 1.96
DECIMALS = 9
SUMS_PER_TASK = 2**20


def paired_gains(
    df: DataFrame,
    label_column: str,
    prediction_columns: Sequence[str],
    cluster_column: str,
    tolerance: float,
) -> DataFrame:
    """Compare each pair of predictions (`step_a` < `step_b`, numbered from 1) on the rows where both are non-null.

    `gain` is the mean reduction in squared error from `step_a` to `step_b`. `gain_se` is its cluster-robust
    standard error over `n_clusters` clusters, or null with fewer than two. `verdict` is `better`, `worse`
    or `undecided`. `near_a` and `near_b` are the fractions of rows with an absolute error of at most `tolerance`.
    """
    step_pairs = list(combinations(range(1, len(prediction_columns) + 1), 2))
    errors = [f"{quoted(label_column)} - {quoted(name)}" for name in prediction_columns]
    losses_sql = ", ".join(f"sum(pow({error}, 2))" for error in errors)
    within_tolerance_sql = ", ".join(
        f"count_if(round(abs({error}), {DECIMALS}) <= {double(tolerance)})"
        for error in errors
    )
    null_flags_sql = ", ".join(f"int({error} IS NULL)" for error in errors)
    # Rows with the same null pattern contribute to the same pairs, so pre-aggregate them before exploding into pairs.
    partial_sums_df = materialize(
        df.groupBy(
            F.expr(f"{quoted(cluster_column)} AS cluster"),
            F.expr(f"concat({null_flags_sql}) AS gaps"),
        ).agg(
            *map(
                F.expr,
                (
                    "count(*) AS n",
                    f"array({losses_sql}) AS losses",
                    f"array({within_tolerance_sql}) AS n_near",
                ),
            )
        )
    )
    n_partitions = max(
        math.ceil(partial_sums_df.count() * len(step_pairs) / SUMS_PER_TASK),
        get_shuffle_parallelism(df.sparkSession),
    )
    pairs_sql = ", ".join(
        f"named_struct('step_a', {a}, 'step_b', {b})" for a, b in step_pairs
    )
    cluster_sums_df = materialize(
        partial_sums_df.drop("gaps")
        .repartition(n_partitions, "cluster")
        .selectExpr("*", f"inline(array({pairs_sql}))")
        .selectExpr("*", "losses[step_a - 1] - losses[step_b - 1] AS d")
        .filter("d IS NOT NULL")
        .groupBy("step_a", "step_b", "cluster")
        .agg(
            *map(F.expr, ("sum(n) AS n", "sum(d) AS d")),
            *(
                F.expr(f"sum(n_near[step_{side} - 1]) AS n_near_{side}")
                for side in "ab"
            ),
        )
        .drop("cluster")
    )

    # Subtract the mean before squaring to avoid catastrophic cancellation in the variance.
    means_df = cluster_sums_df.groupBy("step_a", "step_b").agg(
        F.expr("sum(d) / sum(n) AS gain")
    )
    variance_sql = "sum(pow(d - n * gain, 2)) * try_divide(count(*), count(*) - 1)"
    stats_df = (
        cluster_sums_df.join(F.broadcast(means_df), ["step_a", "step_b"])
        .groupBy("step_a", "step_b")
        .agg(
            *map(
                F.expr,
                ("sum(n) AS n_rows", "count(*) AS n_clusters", "max(gain) AS gain"),
            ),
            F.expr(f"sqrt({variance_sql}) / sum(n) AS gain_se"),
            *(F.expr(f"sum(n_near_{side}) / sum(n) AS near_{side}") for side in "ab"),
        )
    )
    is_significant = (
        f"abs(gain) - {double(CRITICAL_VALUE)} * gain_se > {double(10**-DECIMALS)}"
    )
    return (
        create_local_dataframe(df.sparkSession, step_pairs, "step_a int, step_b int")
        .join(stats_df, ["step_a", "step_b"], "left")
        .fillna(0, ["n_rows", "n_clusters"])
        .selectExpr(
            "*",
            f"if({is_significant}, if(gain > 0, 'better', 'worse'), 'undecided') AS verdict",
        )
    )
