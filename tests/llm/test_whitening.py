"""Test whitening against LAPACK and integer arithmetic, and the exact eigensolver against known eigenvalues."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stratafit.llm.exact_spectrum import (
    characteristic_polynomial,
    largest_roots,
    leading_eigenpairs,
)
from stratafit.llm.jobs import whiten_embeddings
from stratafit.llm.whitening import WhiteningModel, identity_error
from stratafit.session import create_local_dataframe
from stratafit.storage.tables import OutputFolder
from tests.llm.corpora import collect_sorted_by_id
from tests.support import assert_same_rows, sample_table

HADAMARD = np.array(
    [[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], object
)


def table(spark, vectors):
    return create_local_dataframe(
        spark, enumerate(vectors), "vec_id long, embedding array<long>"
    ).repartition(3)


def write_embeddings(data_dir, vectors) -> None:
    ids = pa.array(range(len(vectors)), pa.int64())
    embeddings = pa.array(vectors, pa.list_(pa.float32()))
    arrow_table = pa.table(
        {
            "vec_id": ids,
            "embedding": embeddings,
            "whitened": ids,
            "n": ids,
            "vector": ids,
        }
    )
    pq.write_table(arrow_table, data_dir / "embeddings.parquet", row_group_size=100)


def polynomial_by_traces(matrix: np.ndarray) -> list[int]:
    """Compute characteristic polynomial coefficients with the Faddeev-LeVerrier recurrence."""
    coefficients, power = [1], np.zeros_like(matrix)
    for k in range(1, len(matrix) + 1):
        power = matrix @ (power + coefficients[-1] * np.eye(len(matrix), dtype=object))
        coefficients.append(-power.trace() // k)
    return coefficients


def test_job_matches_floating_point_eigendecomposition(spark, tmp_path):
    valid_vectors = sample_table("embeddings", "sf0.01")["embedding"].to_pylist()
    valid_vectors += [valid_vectors[0]] * 250 + [[3.0] * 64]
    write_embeddings(
        tmp_path, [*valid_vectors, None, [1.0, None], [math.nan] * 64, [-math.inf] * 64]
    )
    x = np.floor(1024 * np.array(valid_vectors)).astype(np.int64) + 100_000
    n = len(valid_vectors)
    centred = x - x.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = (centred @ axes / np.sqrt(variances))[:, :-9:-1]

    actual = (
        whiten_embeddings(spark, tmp_path)
        .toArrow()
        .sort_by([("vec_id", "ascending"), ("component", "ascending")])
    )
    assert actual.schema.types == [
        pa.int64(),
        pa.int32(),
        pa.int64(),
        pa.int64(),
        *[pa.float64()] * 3,
    ]
    vec_id, component, count, deviation, whitened, explained_ratio, error = (
        c.to_numpy().reshape(n, 8) for c in actual
    )
    assert (
        (vec_id.T == np.arange(n)).all()
        and (component == np.arange(1, 9)).all()
        and (count == n).all()
    )
    assert (deviation.T == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)).all()
    assert whitened == pytest.approx(
        expected * np.sign((whitened * expected).sum(axis=0)), abs=1e-9
    )
    assert explained_ratio == pytest.approx(
        np.tile(variances[:-9:-1] / variances.sum(), (n, 1)), rel=1e-12
    )
    assert error == pytest.approx(
        np.abs(np.cov(whitened.T, ddof=0) - np.eye(8)).max(), abs=1e-13
    )


def test_job_handles_empty_input_and_zero_variance(spark, tmp_path):
    for vectors in ([], [None], [[], []]):
        write_embeddings(tmp_path, vectors)
        assert whiten_embeddings(spark, tmp_path).isEmpty()
    write_embeddings(tmp_path, [[1e38], [2e38]])
    assert_same_rows(
        whiten_embeddings(spark, tmp_path),
        [(i, 1, 2, 0, None, None, 0.0) for i in range(2)],
    )
    write_embeddings(tmp_path, [[0.0, 5.0], [1.0, 5.0]])
    first_component = [(i, 1, 2, 1024**2, 2.0 * i - 1, 1.0, 0.0) for i in range(2)]
    assert_same_rows(
        whiten_embeddings(spark, tmp_path),
        first_component + [(i, 2, 2, 1024**2, None, 0.0, 0.0) for i in range(2)],
    )


def test_model_is_invariant_to_large_offset_and_partitioning(spark):
    vectors = np.random.default_rng(0).integers(-50, 50, (5000, 5))
    base_df, shifted_df = (
        table(spark, (vectors + offset).tolist()) for offset in (0, -(2**62) - 12345)
    )
    model = WhiteningModel.fit(base_df.coalesce(1))
    shifted_model = WhiteningModel.fit(shifted_df.repartition(7))
    assert (model.variances, model.axes) == (
        shifted_model.variances,
        shifted_model.axes,
    )
    exprs = "vec_id", "deviation", "posexplode(whitened)"
    assert_same_rows(
        model.transform(base_df).selectExpr(*exprs),
        shifted_model.transform(shifted_df).selectExpr(*exprs),
        1e-14,
    )


def test_equal_variances_yield_orthogonal_axes(spark):
    df = table(
        spark,
        [
            (sign * row).tolist()
            for row in HADAMARD * [[3], [3], [3], [1]]
            for sign in (1, -1)
        ],
    )
    model = WhiteningModel.fit(df)
    assert model.variances == [9.0, 9.0, 9.0, 1.0]
    assert identity_error(model.transform(df)) < 1e-14


def test_reloaded_model_handles_short_incomplete_and_extreme_vectors(spark, tmp_path):
    df = table(
        spark, [[2**63 - 1, 4], [-(2**63)], [1, 2], None, [7, None]]
    ).selectExpr("*", "0 AS whitened")
    WhiteningModel.fit(df).save(OutputFolder(spark, tmp_path))
    model = WhiteningModel.load(OutputFolder(spark, tmp_path))
    actual = collect_sorted_by_id(model.transform(df), "vec_id")
    assert (model.n, model.sums) == (3, [0, 6])
    assert [row["deviation"] for row in actual] == [None, None, 9, None, None]
    assert [row["whitened"][0] for row in actual[:3]] == pytest.approx(
        [1.5**0.5, -(1.5**0.5), 0]
    )
    assert [row["whitened"] for row in actual[3:]] == [None, None]


@pytest.mark.parametrize("density", [1.0, 0.15])
def test_characteristic_polynomial_is_exact(spark, density):
    rng = np.random.default_rng(1)
    factor = (
        rng.integers(-(2**40), 2**40, (9, 12)) * (rng.random((9, 12)) < density)
    ).astype(object)
    assert characteristic_polynomial(spark, factor.T @ factor) == polynomial_by_traces(
        factor.T @ factor
    )


def test_largest_roots_handles_close_repeated_and_zero_roots():
    roots = [10**30 + 1, 10**30, 64, 64, 64, 1, 0, 0]
    polynomial = np.array([1], object)
    for root in roots:
        polynomial = np.append(polynomial, 0) - root * np.insert(polynomial, 0, 0)
    actual = largest_roots(polynomial.tolist(), 8)
    assert [
        abs(root / expected - 1) < Fraction(1, 2**127)
        for root, expected in zip(actual, roots)
    ] == [True] * 6
    assert largest_roots(polynomial.tolist(), 3) == actual[:3]


def test_eigenpairs_are_accurate_for_ill_conditioned_matrix(spark):
    diagonal = [10**40, 7, 5, 2]
    eigenvalues, eigenvectors = leading_eigenpairs(
        spark, HADAMARD.T @ np.diag(np.array(diagonal, object)) @ HADAMARD, 4
    )
    assert list(map(float, eigenvalues)) == [4.0 * value for value in diagonal]
    assert np.abs(eigenvectors @ HADAMARD.T.astype(float) / 2) == pytest.approx(
        np.eye(4), abs=1e-15
    )
