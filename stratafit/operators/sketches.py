"""Fixed-size sketches for profiling tables that are too large for exact aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafit.functions.numbers import is_finite
from stratafit.functions.sql import double, quoted, format_identifiers
from stratafit.operators.profiling import melt
from stratafit.operators.quantiles import QUARTILES
from stratafit.session import create_local_dataframe

# 2^14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def distinct_sketches(
    df: DataFrame, by: Sequence[str], column_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute `n_rows` and a HyperLogLog sketch of each named column set, per group."""
    sketch_exprs = (
        F.expr(
            f"hll_sketch_agg(xxhash64({format_identifiers(columns)}), {REGISTER_BITS}) AS {quoted(name)}"
        )
        for name, columns in column_sets.items()
    )
    return df.groupBy(*by).agg(F.expr("count(*) AS n_rows"), *sketch_exprs)


def estimate_distinct(
    sketches_df: DataFrame, sketch_columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Merge stored sketches within each group and estimate their distinct counts."""
    estimate_exprs = []
    for name in map(quoted, sketch_columns):
        union_sql = f"hll_union_agg({name})"
        # The estimate of an unmerged sketch depends on insertion order. Merging the sketch with
        # itself makes the estimate depend only on the set of values.
        estimate_exprs.append(
            F.expr(
                f"hll_sketch_estimate(hll_union({union_sql}, {union_sql})) AS {name}"
            )
        )
    return sketches_df.groupBy(*by).agg(
        F.expr("coalesce(sum(n_rows), 0) AS n_rows"), *estimate_exprs
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return `variable`, `measured`, `n` and `n_total` for values in at least a `min_support` fraction of rows.

    A Misra-Gries summary yields a bounded candidate set that contains every frequent value. A
    second pass counts only those candidates, so the long tail of rare values is never shuffled.
    """
    values_df = melt(df, [], columns)
    [frequent_items] = df.freqItems(list(columns), min_support / 2).collect()
    pairs = [
        (name, value)
        for name, candidates in zip(columns, frequent_items)
        for value in candidates
    ]
    return (
        values_df.join(
            F.broadcast(
                create_local_dataframe(df.sparkSession, pairs, values_df.schema)
            ),
            values_df.columns,
        )
        .groupBy("variable", "measured")
        .agg(F.expr("count(*) AS n"), F.expr(f"{df.count()}L AS n_total"))
        .filter(f"try_divide(n, n_total) >= {double(min_support)}")
    )


def approximate_quartiles(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the exact count, minimum and maximum and approximate quartiles per group and column in one pass."""
    quartiles_sql = (
        f"percentile_approx(measured, array{QUARTILES}, {QUANTILE_ACCURACY})"
    )
    return (
        melt(df, by, columns)
        .filter(is_finite("measured"))
        .groupBy(*by, "variable")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(measured) AS minimum"),
            *(
                F.expr(f"{quartiles_sql}[{i}] AS {name}")
                for i, name in enumerate(["q1", "median", "q3"])
            ),
            F.expr("max(measured) AS maximum"),
        )
    )
