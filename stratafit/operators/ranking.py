"""Ranking operators: global row numbers, running totals, top-k and tuning-grid selection."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratafit.functions.sql import quoted
from stratafit.operators.totals import add_up
from stratafit.session import create_local_dataframe
from stratafit.storage.scratch import materialize

# Round scores to this many decimals so that floating-point summation order cannot break ties.
SCORE_DECIMALS = 12


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a global row number starting at 1. The ordering must have no ties.

    Rows are numbered within each range partition, then offset by the sizes of the preceding
    partitions. This avoids an unpartitioned window, which would sort the whole table in one task.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _id",
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = create_local_dataframe(
        df.sparkSession,
        [
            (partition_id, start - first_id)
            for (partition_id, first_id, _), start in zip(partition_stats, starts)
        ],
        "_range int, _shift bigint",
    )
    return partitioned_df.join(F.broadcast(offsets), "_range").selectExpr(
        "* EXCEPT (_range, _id, _shift)", f"_id + _shift AS {quoted(output_column)}"
    )


def with_running_totals(
    df: DataFrame, group_column: str, order_by: str, value_columns: Sequence[str]
) -> DataFrame:
    """Add each value column's inclusive running sum `<name>_so_far` and total `<name>_total` per group.

    Assumes few groups, each ordered without ties. Each range partition sums its own rows and adds
    the totals of the preceding partitions, so no group has to fit in one task.
    """
    partitioned_df = materialize(
        df.repartitionByRange(group_column, order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(group_column)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = add_up(
        partitioned_df.select(group_column, "_range", *value_columns),
        group_column,
        "_range",
    ).select(
        *(
            group_column,
            "_range",
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in value_columns
            ),
        ),
        F.struct(
            *(
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
                for name in value_columns
            )
        ).alias("_carried"),
    )
    partition_window = (
        Window.partitionBy(group_column, "_range")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{name}_so_far": F.col("_carried")[name] + F.sum(name).over(partition_window)
        for name in value_columns
    }
    return (
        partitioned_df.join(F.broadcast(offsets), [group_column, "_range"])
        .withColumns(running_totals)
        .drop("_range", "_carried")
    )


def get_top_k(
    df: DataFrame,
    order_by: Sequence[Column | str],
    k: int,
    output_column: str = "place",
) -> DataFrame:
    """Return the top `k` rows, ranked from 1. Each task emits only its local top `k`."""
    top_df = df.orderBy(*order_by).limit(k).coalesce(1).sortWithinPartitions(*order_by)
    return top_df.selectExpr(
        f"int(monotonically_increasing_id() + 1) AS {quoted(output_column)}", "*"
    )


def rank_frequencies(
    counts: DataFrame, value_column: str, count_column: str
) -> DataFrame:
    """Add each value's `share` of the total and its rank `place` by descending count; rank 1 is the mode."""
    ranked_df = with_global_row_number(
        counts, [F.desc(count_column), value_column], "place"
    )
    share = F.col(count_column) / ranked_df.agg(F.sum(count_column)).scalar()
    return ranked_df.select(*counts.columns, share.alias("share"), "place")


def factor_levels(df: DataFrame, column: str) -> DataFrame:
    """Return a column's distinct non-null values with their count `n` and a `level_code` assigned in sort order."""
    counts = df.dropna(subset=[column]).groupBy(column).agg(F.expr("count(*) AS n"))
    return with_global_row_number(counts, [column], "level_code").select(
        column, "level_code", "n"
    )


def mark_best(
    grid: DataFrame,
    param_column: str,
    score_column: str,
    maximize: bool = False,
    prefer_larger: bool = False,
) -> DataFrame:
    """Add an `is_best` flag to a tuning grid with one row per parameter value.

    Null scores are never selected. Ties go to the smaller parameter value unless `prefer_larger` is set.
    """
    quoted_param = quoted(param_column)
    loss = f"{'-' if maximize else ''}round({quoted(score_column)}, {SCORE_DECIMALS})"
    tie_break = f"{'-' if prefer_larger else ''}{quoted_param}"
    best_expr = f"min_by({quoted_param}, struct({loss}, {tie_break})) FILTER (WHERE {loss} IS NOT NULL)"
    return (
        grid.coalesce(1)
        .selectExpr("collect_list(struct(*)) AS _grid", f"{best_expr} AS _best")
        .selectExpr("inline(sort_array(_grid))", "_best")
        .selectExpr("* EXCEPT (_best)", f"{quoted_param} <=> _best AS is_best")
    )
