"""Test holdout splits and bootstrap resampling."""

from __future__ import annotations

from hashlib import md5

import pytest

from stratafit.operators.sampling import (
    bootstrap_weights,
    repair_holdout,
    split_by_quantiles,
    split_stratified,
    with_hash_prefix,
)
from stratafit.session import create_local_dataframe
from tests import brute_force
from tests.support import as_tuples, assert_same_rows


def lot(row_id, seed=1):
    return md5(f"{seed}:salt:{row_id}".encode()).hexdigest()


def held_out(split_df):
    return sorted(
        row_id for (row_id,) in as_tuples(split_df.filter("held_out").select("id"))
    )


def test_holds_out_ten_percent_per_class_rounded_up_regardless_of_partitioning(spark):
    df = spark.range(309).selectExpr(
        "id", "CASE WHEN id < 60 THEN 'a' WHEN id < 160 THEN 'b' ELSE 'c' END AS label"
    )
    class_quotas = {range(60): 6, range(60, 160): 10, range(160, 309): 15}
    expected = sorted(
        row_id
        for ids, quota in class_quotas.items()
        for row_id in sorted(ids, key=lot)[:quota]
    )
    assert held_out(split_stratified(df, "label", "id", "salt")) == expected
    assert (
        held_out(split_stratified(df.repartition(7), "label", "id", "salt")) == expected
    )


@pytest.mark.parametrize(("fraction", "quota"), [(0.07, 7), (1.0, 100)])
def test_split_respects_fraction_and_seed(spark, fraction, quota):
    split_df = split_stratified(
        spark.range(100).selectExpr("id", "0 AS label"),
        "label",
        "id",
        "salt",
        fraction,
        seed=2,
    )
    assert held_out(split_df) == sorted(
        sorted(range(100), key=lambda row_id: lot(row_id, seed=2))[:quota]
    )


@pytest.mark.parametrize("prefix", ["00", "ff"])
def test_split_is_exact_with_skewed_hashes(spark, prefix):
    ids = [row_id for row_id in range(300_000) if lot(row_id).startswith(prefix)][:1000]
    df = create_local_dataframe(
        spark, [(row_id, "a") for row_id in ids], "id bigint, label string"
    )
    assert held_out(split_stratified(df, "label", "id", "salt")) == sorted(
        sorted(ids, key=lot)[:100]
    )


def test_precomputed_hash_prefixes_do_not_change_split(spark):
    df = with_hash_prefix(
        spark.range(30_000).selectExpr("id", "0 AS label"), "id", "salt"
    )
    assert held_out(split_stratified(df, "label", "id", "salt")) == sorted(
        sorted(range(30_000), key=lot)[:3000]
    )


def test_rejects_out_of_range_fraction(spark):
    with pytest.raises(ValueError, match="fraction"):
        split_stratified(spark.range(3), "id", "id", "salt", fraction=10)


@pytest.mark.parametrize(
    ("values", "strata"),
    [
        ([1, 1, 1, 2, 3], [1, 1, 1, 1, 2]),
        ([4, 4], [1, 1]),
        ([1, 5], [1, 4]),
        ([1, 2, 3, 4, 5, 6], [1, 1, 2, 3, 4, 4]),
    ],
)
def test_quantile_strata_include_upper_bound(spark, values, strata):
    split_df = split_by_quantiles(
        create_local_dataframe(spark, enumerate(values), "id int, value double"),
        "value",
        "id",
        "salt",
    )
    rows = sorted(split_df.collect())
    assert [row.stratum for row in rows] == strata
    assert sorted(row.stratum for row in rows if row.held_out) == sorted(set(strata))


def test_repair_holdout_checks_keys_against_original_training_rows(spark):
    rows = [
        (1, 10, False),
        (2, 20, False),
        (1, 20, True),
        (1, 30, True),
        (2, 30, True),
        (3, 10, True),
    ]
    repaired_df = repair_holdout(
        create_local_dataframe(spark, rows, "u int, m int, held_out boolean"),
        ["m", "u"],
    )
    assert_same_rows(repaired_df.filter("held_out"), [(1, 20, True, False)])
    assert_same_rows(
        repaired_df.filter("moved_back").select("u", "m"), [(1, 30), (2, 30), (3, 10)]
    )
    assert repaired_df.count() == len(rows)


def test_bootstrap_makes_exactly_n_hash_based_draws_per_resample(spark):
    weighted_df = bootstrap_weights(
        spark.range(50).repartition(5), ["id"], times=3, seed=9
    )
    assert sorted(as_tuples(weighted_df)) == list(
        enumerate(brute_force.bootstrap(50, times=3, seed=9).T.tolist())
    )
