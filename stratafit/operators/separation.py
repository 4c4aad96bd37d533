"""Exact per-column class separation metrics (AUC and Kolmogorov-Smirnov), computed without a cross join."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafit.functions.numbers import is_finite
from stratafit.functions.sql import quoted, text
from stratafit.operators.ranking import with_running_totals
from stratafit.session import create_local_dataframe


def class_separation(
    df: DataFrame, columns: Sequence[str], label_column: str, classes: Sequence[str]
) -> DataFrame:
    """Return separation metrics per `variable` and class pair, with the finite value counts `n_a` and `n_b`.

    `auc` is the probability that a `class_a` value exceeds a `class_b` value, with ties counting half.
    `max_gap` is the Kolmogorov-Smirnov statistic (the largest difference between the empirical CDFs), and
    `cut_value` is the smallest value that attains it. All three are null if either class has no values.
    """
    doubles_sql = ", ".join(f"double({quoted(name)}) + 0" for name in columns)
    values_df = df.selectExpr(
        f"{quoted(label_column)} AS label",
        f"posexplode(array({doubles_sql})) AS (column_no, value)",
    )
    count_exprs = {
        f"n{i}": F.expr(f"count_if(label = {text(name)}) AS n{i}")
        for i, name in enumerate(classes)
    }
    counts_df = (
        values_df.filter(is_finite("value"))
        .groupBy("column_no", "value")
        .agg(*count_exprs.values())
    )

    def build_class_struct(i: int) -> str:
        return f"named_struct('here', n{i}, 'up_to', CAST(n{i}_so_far AS decimal(18)), 'total', n{i}_total)"

    pairs = list(combinations(range(len(classes)), 2))
    pairs_sql = ", ".join(
        f"{pair_no}, {build_class_struct(a)}, {build_class_struct(b)}"
        for pair_no, (a, b) in enumerate(pairs)
    )
    stats_df = (
        with_running_totals(counts_df, "column_no", "value", list(count_exprs))
        .selectExpr(
            "column_no", "value", f"stack({len(pairs)}, {pairs_sql}) AS (pair_no, a, b)"
        )
        .filter("a.here + b.here > 0")
        .groupBy("column_no", "pair_no")
        .agg(
            *map(F.expr, ("max(a.total) AS n_a", "max(b.total) AS n_b")),
            F.expr("sum(a.here * (2 * b.up_to - b.here)) AS half_wins"),
            F.expr(
                "min(struct(-abs(a.up_to * b.total - b.up_to * a.total) AS gap, value)) AS widest"
            ),
        )
    )
    name_rows = [
        (column_no, pair_no, name, classes[a], classes[b])
        for column_no, name in enumerate(columns)
        for pair_no, (a, b) in enumerate(pairs)
    ]
    return (
        create_local_dataframe(
            df.sparkSession,
            name_rows,
            "column_no int, pair_no int, variable string, a string, b string",
        )
        .join(stats_df, ["column_no", "pair_no"], "left")
        .fillna(0, ["n_a", "n_b"])
        .selectExpr(
            *("variable", "a AS class_a", "b AS class_b", "n_a", "n_b"),
            "try_divide(double(half_wins), 2D * n_a * n_b) AS auc",
            "try_divide(double(-widest.gap), double(n_a) * n_b) AS max_gap",
            "if(least(n_a, n_b) > 0, widest.value, NULL) AS cut_value",
        )
    )
