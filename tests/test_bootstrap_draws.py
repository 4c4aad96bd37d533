"""Test that bootstrap draws are packed for the shuffle and that each is counted once for its sampled row."""

from __future__ import annotations

import pytest

from stratafit.operators import sampling
from stratafit.storage.scratch import materialize
from tests import brute_force
from tests.support import as_tuples, setting, shuffled_bytes


def test_draws_are_not_shuffled_as_individual_rows(spark):
    with shuffled_bytes(spark) as shuffle_sizes:
        weighted_df = materialize(sampling.bootstrap_weights(spark.range(6000), ["id"]))
    assert sorted(as_tuples(weighted_df)) == list(
        enumerate(brute_force.bootstrap(6000).T.tolist())
    )
    assert sum(shuffle_sizes) < 6000 * sampling.RESAMPLES * 6


@pytest.mark.parametrize(("counters", "times"), [(1, 1), (2, 3), (64, 3)])
def test_weights_are_independent_of_draw_packing(spark, monkeypatch, counters, times):
    monkeypatch.setattr(sampling, "COUNTERS_PER_STRETCH", counters)
    monkeypatch.setattr(sampling, "DRAWS_PER_PACKING", 10)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        weighted_rows = as_tuples(
            sampling.bootstrap_weights(spark.range(100), ["id"], times)
        )
    assert sorted(weighted_rows) == list(
        enumerate(brute_force.bootstrap(100, times=times).T.tolist())
    )


@pytest.mark.parametrize("n", [0, 20])
def test_bootstrap_weights_preserves_input_columns(spark, n):
    input_df = spark.range(n).selectExpr(
        "id",
        "if(id % 2 = 0, null, id / 3) AS `a.b`",
        "timestamp_micros(id) AS stretch",
        "map('k', array(cast(id AS decimal(30, 4)))) AS row",
    )
    result_df = sampling.bootstrap_weights(input_df, ["id"], times=2).drop("weights")
    assert result_df.dtypes == input_df.dtypes
    assert sorted(result_df.collect()) == input_df.collect()
