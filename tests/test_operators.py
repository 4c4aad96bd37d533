"""Test the join, quantile, ranking, history and unseen-item operators against naive implementations."""

from __future__ import annotations

import random
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratafit.operators.history import with_prior_stats, with_tenure
from stratafit.operators.imputation import impute_mean
from stratafit.operators.joins import lookup_join, null_safe_anti_join
from stratafit.operators.quantiles import exact_quantiles
from stratafit.operators.ranking import mark_best, with_global_row_number
from stratafit.operators.unseen import get_top_k_unseen
from stratafit.session import ensure_parallelism, create_local_dataframe
from tests.support import as_tuples, assert_same_rows, setting

DISABLE_PARTITION_COALESCING = ("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, without_broadcast, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN 999 WHEN 2 THEN nullif(id % 50, 2) END AS key"
    facts_df = spark.range(0, 6000, numPartitions=6).selectExpr("id", key_expr)
    lookup_rows = [(1, "again"), (None, "none"), *((i, str(i)) for i in range(30))]
    lookup_df = create_local_dataframe(spark, lookup_rows, "key int, name string")
    assert_same_rows(
        lookup_join(facts_df, lookup_df, how=how),
        as_tuples(facts_df.join(lookup_df, "key", how)),
    )


def test_joins_preserve_columns_that_collide_with_internal_names(
    spark, without_broadcast
):
    facts_df = spark.range(0, 900, numPartitions=3).selectExpr(
        "id % 3 AS key", "id AS _salt", "'x' AS _SALTS"
    )
    lookup_df = create_local_dataframe(
        spark, [(0, 5, 6), (1, 7, 8)], "key long, __salt int, _shared int"
    )
    joined_df = lookup_join(facts_df, lookup_df, "key")
    assert joined_df.columns == ["key", "_salt", "_SALTS", "__salt", "_shared"]
    assert_same_rows(joined_df, as_tuples(facts_df.join(lookup_df, "key", "left")))
    assert_same_rows(
        null_safe_anti_join(lookup_df, lookup_df.filter("key = 0")), [(1, 7, 8)]
    )


def test_salted_lookup_spreads_skewed_key_across_partitions(spark, without_broadcast):
    facts_df = spark.range(0, 40_000, numPartitions=16).selectExpr(
        "if(id % 10 = 0, id, 7) AS key"
    )
    with setting(spark, *DISABLE_PARTITION_COALESCING):
        joined_df = lookup_join(
            facts_df, spark.range(40_000).selectExpr("id AS key", "-id AS value")
        )
        partition_sizes = (
            joined_df.groupBy(F.spark_partition_id()).agg(F.count("value")).collect()
        )
    assert max(size for _, size in partition_sizes) < 20_000


def test_null_safe_anti_join_treats_nulls_as_equal(spark):
    left_df = create_local_dataframe(
        spark,
        [("same", 1, None), ("swapped", None, 1), ("new", 2, 2)],
        "note string, a int, b int",
    )
    right_df = create_local_dataframe(spark, [(None, 1), (None, 1)], "b int, a int")
    assert as_tuples(
        null_safe_anti_join(left_df, right_df).select("note").sort("note")
    ) == [("new",), ("swapped",)]


def test_quantiles_are_exact_on_edge_case_distributions(spark):
    rng, n = np.random.default_rng(0), 3001
    columns = {
        "bell": rng.normal(size=n),
        "pile": np.where(rng.random(n) < 0.4, 2.0, rng.normal(2, 1e-9, n)),
        "neighbouring doubles": 1 + rng.integers(0, 9, n) * 2.0**-52,
        "wild": rng.choice([-1, 1], n) * 10.0 ** rng.uniform(-12, 300, n),
        "constant": np.full(n, -3.5),
        "gaps": np.where(
            rng.random(n) < 0.5, rng.choice([nan, inf, -inf], n), rng.random(n)
        ),
    }
    df = create_local_dataframe(
        spark, zip(*columns.values()), ", ".join(f"`{name}` double" for name in columns)
    )
    probabilities = (0, 0.1, 0.25, 0.5, 0.999, 1)
    for name, summary in exact_quantiles(df, list(columns), probabilities).items():
        values = columns[name][np.isfinite(columns[name])]
        assert summary.quantiles == pytest.approx(
            np.quantile(values, probabilities), rel=1e-12, abs=0
        )
        assert summary.n_up_to == tuple(
            (values <= quantile).sum() for quantile in summary.quantiles
        )
        assert (summary.n, summary.minimum, summary.maximum) == (
            len(values),
            values.min(),
            values.max(),
        )


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(5000).selectExpr("id", "if(id % 3 = 0, 0, id % 97) AS score")
    with setting(spark, *DISABLE_PARTITION_COALESCING):
        numbered_df = with_global_row_number(df, [F.desc("score"), "id"], "place")
    sorted_rows = sorted(as_tuples(df), key=lambda row: (-row[1], row[0]))
    assert_same_rows(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, 1)],
    )


@pytest.mark.parametrize(
    ("maximize", "prefer_larger", "best"),
    [(False, False, 1), (False, True, 2), (True, False, 3)],
)
def test_mark_best_skips_nulls_and_breaks_ties(spark, maximize, prefer_larger, best):
    grid_df = create_local_dataframe(
        spark, [(0, None), (1, 1.0 + 1e-14), (2, 1.0), (3, 2.0)], "k int, score double"
    )
    assert as_tuples(
        mark_best(grid_df, "k", "score", maximize, prefer_larger)
        .filter("is_best")
        .select("k")
    ) == [(best,)]


def test_tenure_is_computed_per_group(spark):
    years = [
        ("train", 1996),
        ("train", 1999),
        ("test", 1998),
        ("test", 2000),
        ("test", None),
    ]
    tenure_df = with_tenure(
        create_local_dataframe(spark, years, "part string, year int"),
        ["part"],
        "year",
        "start",
        "age",
    )
    assert_same_rows(
        tenure_df.select("year", "age"),
        [(1996, 0), (1999, 3), (1998, 0), (2000, 2), (None, None)],
    )


def test_prior_stats_are_exact_with_skewed_key_and_timestamp(spark):
    rng = random.Random(0)
    rows = [("hot", 5, i, rng.random()) for i in range(0, 900, 3)]
    rows += [
        (rng.choice(["hot", "a", "b'"]), rng.randrange(12), i, 1.0)
        for i in range(900)
        if i % 3
    ]
    expected = []
    for row in rows:
        prior_values = [
            other[3] for other in rows if other[0] == row[0] and other[1] < row[1]
        ]
        position = sum(other[0] == row[0] and other <= row for other in rows)
        expected.append(
            (
                *row,
                len(prior_values),
                sum(prior_values) / len(prior_values) if prior_values else None,
                position,
            )
        )
    df = create_local_dataframe(
        spark, rows, "key string, at int, id bigint, value double"
    )
    assert_same_rows(with_prior_stats(df, "key", "at", "id", "value"), expected)


@pytest.mark.parametrize("k", [10, 70])
def test_top_k_unseen_items_for_light_and_heavy_users(spark, k):
    rng, n_items = random.Random(0), 300
    seen = [*map(range, (1, 54, 55, 64, 200, 297, 300)), rng.sample(range(300), 280)]
    interactions_df = create_local_dataframe(
        spark,
        [(user, item) for user, items in enumerate(seen) for item in items] * 2,
        "u int, item int",
    )
    ranking_df = spark.range(n_items).selectExpr("int(id) AS item", "id + 1 AS rank")
    expected = [
        (user, position, item + 1)
        for user, items in enumerate(seen)
        for position, item in enumerate(sorted(set(range(n_items)) - set(items))[:k], 1)
    ]
    assert_same_rows(
        get_top_k_unseen(interactions_df, ranking_df, "u", "item", k), expected
    )


def test_impute_mean_returns_null_for_column_without_finite_values(spark):
    df = create_local_dataframe(
        spark, [(1.0, None), (nan, inf), (4.0, None)], "a double, b double"
    )
    assert_same_rows(
        impute_mean(df, ["a", "b"]), [(1.0, None), (2.5, None), (4.0, None)]
    )


def test_ensure_parallelism_repartitions_only_when_cores_would_be_idle(spark):
    n_cores = spark.sparkContext.defaultParallelism
    single_partition_df = spark.range(0, 999, numPartitions=1)
    balanced_df = spark.range(0, 999, numPartitions=n_cores)
    repartitioned_df = ensure_parallelism(single_partition_df, "id")
    assert_same_rows(repartitioned_df, single_partition_df)
    assert repartitioned_df.select(F.spark_partition_id()).distinct().count() == n_cores
    assert ensure_parallelism(balanced_df, "id") is balanced_df
    with setting(spark, "spark.sql.files.maxPartitionBytes", 100):
        assert ensure_parallelism(single_partition_df, "id") is single_partition_df
