"""Test that skip sampling matches the distribution of independent Bernoulli trials per row and sample."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
import pytest

from stratafit.functions.arrays import mix
from stratafit.operators import thinning
from stratafit.operators.thinning import Thinning, draw_sample_weights

SAMPLING_HASHES = mix(np.arange(40_000, dtype=np.uint64))


def weight_matrix(expected_weights: np.ndarray, n_samples: int) -> np.ndarray:
    weights = np.zeros((len(SAMPLING_HASHES), n_samples), int)
    row_idx, sample_idx, drawn_weights = draw_sample_weights(
        SAMPLING_HASHES, expected_weights, n_samples
    )
    np.add.at(weights, (row_idx, sample_idx), drawn_weights)
    assert np.count_nonzero(weights) == len(row_idx)
    return weights


@pytest.mark.parametrize("expected", [0, 0.01, 0.5, 0.999, 1, 2.25])
def test_weight_rounding_is_unbiased_and_independent_across_samples(expected):
    weights = weight_matrix(np.full(len(SAMPLING_HASHES), float(expected)), 20)
    fraction = expected % 1
    variance = fraction * (1 - fraction)
    assert set(np.unique(weights)) == {np.floor(expected), np.ceil(expected)}
    assert weights.mean(axis=0) == pytest.approx(
        expected, abs=4 * (variance / len(SAMPLING_HASHES)) ** 0.5
    )
    assert weights.sum(axis=1).var() == pytest.approx(20 * variance, rel=0.1)
    assert np.abs(np.triu(np.cov(weights.T), 1)).max() <= 0.06 * variance


@pytest.mark.parametrize("n_samples", [50, 50_000])
def test_draw_count_scales_with_sampled_rows_not_sample_count(monkeypatch, n_samples):
    draw_counts = []
    monkeypatch.setattr(
        thinning, "mix", lambda states: draw_counts.append(len(states)) or mix(states)
    )
    n_sampled = len(
        draw_sample_weights(
            SAMPLING_HASHES, np.full(len(SAMPLING_HASHES), 2 / n_samples), n_samples
        )[0]
    )
    assert n_sampled == pytest.approx(2 * len(SAMPLING_HASHES), rel=0.02)
    assert sum(draw_counts) == n_sampled + len(SAMPLING_HASHES)


def test_thinning_shuffles_only_sampled_rows_and_is_independent_of_partitioning(spark):
    weights_expr = "array(if(id = 0, 10000, 1L), id % 2 * 2, 0L) AS weights"
    df = spark.range(20_000).selectExpr("id AS key", "id / 2 AS x", weights_expr)
    sampler = Thinning(["x"], n_samples=30, share=0.01, seed=1)

    def collect_samples(n_partitions: int) -> list[np.ndarray]:
        packed = sampler.parcels(df.repartition(n_partitions)).toArrow()
        assert len(packed) <= 60 * n_partitions
        return [
            sampler.unpack(
                packed.filter(pc.field("resample") * 30 + pc.field("sample") == n)
            )
            for n in range(90)
        ]

    samples = collect_samples(2)
    assert all(map(np.array_equal, samples, collect_samples(7)))
    assert all(sample[0].tolist()[:2] == (0, 100) for sample in samples[:30])
    first, second, third = (
        np.concatenate(samples[start : start + 30]) for start in (0, 30, 60)
    )
    assert [part["weight"].sum() for part in (first, second, third)] == pytest.approx(
        [9000, 6000, 0], rel=0.04
    )
    assert (second["key"] % 2 == 1).all() and (
        second["values"][:, 0] == second["key"] / 2
    ).all()
