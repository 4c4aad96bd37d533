"""Point-in-time features computed from each entity's history."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratafit.functions.sql import quoted, text
from stratafit.operators.joins import lookup_join
from stratafit.session import create_local_dataframe, get_shuffle_parallelism
from stratafit.storage.scratch import materialize

BOUNDARIES_PER_TASK = 16
MAX_BOUNDARIES = 50_000


def get_first_periods(
    df: DataFrame, keys: Sequence[str], period_col: str, start_col: str
) -> DataFrame:
    """Return each entity's earliest period as `start_col` and its row count as `n`."""
    return df.groupBy(*keys).agg(
        F.min(period_col).alias(start_col), F.expr("count(*) AS n")
    )


def with_tenure(
    df: DataFrame, keys: Sequence[str], period_col: str, start_col: str, tenure_col: str
) -> DataFrame:
    """Add the entity's earliest period as `start_col` and the periods elapsed since then as `tenure_col`.

    The minimum is aggregated and joined back, because a window would put all rows of a hot
    key into one task.
    """
    first_periods = materialize(get_first_periods(df, keys, period_col, start_col))
    joined_df = lookup_join(df, first_periods.drop("n"), keys, counts=first_periods)
    return joined_df.withColumn(
        tenure_col, F.expr(f"{quoted(period_col)} - {quoted(start_col)}")
    )


def with_prior_stats(
    df: DataFrame,
    key: str,
    time_col: str,
    id_col: str,
    value_col: str,
    entities: DataFrame | None = None,
) -> DataFrame:
    """Add `n_before` and `mean_before` over the entity's strictly earlier rows, and `position`.

    `position` numbers an entity's rows from 1 by time and id. The four input columns must be numeric or
    string, and only `value_col` may be null: such rows get results but do not contribute to other rows'.
    Long histories are split into range buckets whose windows run in separate tasks, and each bucket
    then adds the totals of the preceding buckets. The rows are shuffled once, and the same shuffle is
    reused to join `entities`, a table with at most one row per key.
    """
    key_sql, time_sql, id_sql, value_sql = map(
        quoted, (key, time_col, id_col, value_col)
    )
    bucketed_df = _with_range_buckets(df, key, time_col, id_col)
    bucket_totals = (
        bucketed_df.filter("_slice > 0")
        .groupBy(key, "_slice")
        .agg(
            F.expr(f"min({time_sql}) AS _time"),
            F.expr(f"count({value_sql}) AS _n"),
            F.expr(f"sum({value_sql}) AS _total"),
        )
    )
    # Small enough to broadcast: at most four buckets for each of the `MAX_BOUNDARIES` boundaries.
    offsets = _with_cumulative_totals(
        bucket_totals, key_sql, "_time", "_slice", "_n", "_total"
    ).selectExpr(
        key_sql, "_slice", "_ahead AS _carried_ahead", "_earlier AS _carried_earlier"
    )
    n_before = "(_earlier.n + coalesce(_carried_earlier.n, 0))"
    total_before = "_earlier.total + coalesce(_carried_earlier.total, 0)"
    if entities is not None:
        replicated_df = entities.join(
            F.broadcast(offsets.select(key, "_slice")), key, "left"
        ).fillna(0, ["_slice"])
        bucketed_df = bucketed_df.join(replicated_df, [key, "_slice"], "left")
    return (
        _with_cumulative_totals(
            bucketed_df,
            f"{key_sql}, _slice",
            time_sql,
            id_sql,
            f"int({value_sql} IS NOT NULL)",
            value_sql,
        )
        .join(F.broadcast(offsets), [key, "_slice"], "left")
        .selectExpr(
            *map(
                quoted,
                df.columns + ([] if entities is None else entities.drop(key).columns),
            ),
            f"{n_before} AS n_before",
            f"try_divide({total_before}, {n_before}) AS mean_before",
            "1 + _ahead.n + coalesce(_carried_ahead.n, 0) AS position",
        )
    )


def _with_cumulative_totals(
    df: DataFrame,
    partition_by: str,
    time_sql: str,
    tie_breaker: str,
    count_sql: str,
    total_sql: str,
) -> DataFrame:
    """Add each partition's running count and total over preceding (`_ahead`) and strictly earlier (`_earlier`) rows."""
    window_spec = f"PARTITION BY {partition_by} ORDER BY {time_sql}, {tie_breaker}"
    exclusive_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    inclusive_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    return df.selectExpr(
        "*",
        f"NOT ({time_sql} <=> lag({time_sql}) OVER ({window_spec})) AS _opens_time",
        f"""named_struct('n', coalesce(sum({count_sql}) {exclusive_window}, 0),
                         'total', coalesce(sum({total_sql}) {exclusive_window}, 0)) AS _ahead""",
    ).selectExpr(
        "*",
        f"last(CASE WHEN _opens_time THEN _ahead END, true) {inclusive_window} AS _earlier",
    )


def _with_range_buckets(
    df: DataFrame, key: str, time_col: str, id_col: str
) -> DataFrame:
    """Add the bucket id `_slice`: 0 for entities that are not split, otherwise increasing with time and id.

    Boundaries are randomly sampled rows, so entities are split in proportion to their size. Extra
    boundaries go before and after each sampled timestamp. A bucket therefore holds either complete
    timestamps or part of a single one, and even a single skewed timestamp is spread across buckets.
    """
    spark = df.sparkSession
    sort_keys = df.select(key, time_col, F.lit(0), id_col).toDF(
        "entity", "time", "side", "id"
    )
    sample_size = min(
        BOUNDARIES_PER_TASK * get_shuffle_parallelism(spark), MAX_BOUNDARIES
    )
    sampled_rows = sort_keys.sample(
        min(1.0, sample_size / max(sort_keys.count(), 1)), seed=0
    ).collect()
    boundaries = {(row.entity, row.time, 0, row.id) for row in sampled_rows}
    boundaries |= {
        (row.entity, row.time, side, None) for row in sampled_rows for side in (-1, 1)
    }

    entities = {(row.entity,) for row in sampled_rows}
    split_entities = create_local_dataframe(
        spark, entities, df.select(key).schema
    ).selectExpr("*", "true AS _is_cut")
    sort_key_sql = f"struct({quoted(key)} AS entity, {quoted(time_col)} AS time, 0 AS side, {quoted(id_col)} AS id)"
    bucket_id = _search_sorted(sorted(boundaries), sort_keys, sort_key_sql)
    return (
        df.join(F.broadcast(split_entities), key, "left")
        .withColumn("_slice", F.when(F.col("_is_cut"), bucket_id).otherwise(0))
        .drop("_is_cut")
    )


def _search_sorted(
    boundaries: Sequence[tuple], schema_df: DataFrame, sort_key_sql: str
) -> Column:
    """Return one plus the number of sorted boundaries at or below the sort key, using binary search."""
    boundaries_json = json.dumps(
        [dict(zip(schema_df.columns, boundary)) for boundary in boundaries]
    )
    array_sql = f"from_json({text(boundaries_json)}, 'array<{schema_df.schema.simpleString()}>')"
    steps = ", ".join(
        str(2**power) for power in range(len(boundaries).bit_length(), -1, -1)
    )
    next_index_sql = f"if(try_element_at({array_sql}, passed + step) <= {sort_key_sql}, passed + step, passed)"
    return F.expr(
        f"1 + aggregate(array({steps}), 0, (passed, step) -> {next_index_sql})"
    )
