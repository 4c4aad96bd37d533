"""Leading eigenvalues and eigenvectors of an integer scatter matrix, computed from its exact characteristic polynomial.

Spark tasks reduce the matrix to Hessenberg form modulo word-sized primes, and the resulting polynomials
are combined with the Chinese remainder theorem. The roots are isolated and refined in exact arithmetic.
Tasks then find the null space of (matrix - root * I) by inverse iteration. The precision scales with
the dynamic range of the roots, so small components stay accurate alongside very large ones.

See Cohen, "A Course in Computational Algebraic Number Theory" (1993), section 2.2.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from decimal import Decimal, localcontext
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Root precision in bits. Roots that agree to half this precision share one null space.
ROOT_BITS = 128
GUARD_DIGITS = 60
N_ITERATIONS = 3


def leading_eigenpairs(
    spark: SparkSession, matrix: np.ndarray, count: int
) -> tuple[list[Fraction], np.ndarray]:
    """Return up to `count` largest positive eigenvalues, with multiplicity, and their unit eigenvectors as rows.

    The matrix must be symmetric, positive semidefinite and contain Python integers.
    """
    roots = largest_roots(characteristic_polynomial(spark, matrix), count)
    cluster_starts = [
        i
        for i, root in enumerate(roots)
        if i == 0 or roots[i - 1] - root > root / 2 ** (ROOT_BITS // 2)
    ]
    clusters = [
        roots[start:end] for start, end in pairwise([*cluster_starts, len(roots)])
    ]
    eigenvectors = _parallel_map(spark, partial(null_vectors, matrix), clusters)
    return roots, np.concatenate([np.zeros(0), *eigenvectors]).reshape(
        len(roots), len(matrix)
    )


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Return the coefficients of det(xI - matrix), highest degree first."""
    # The coefficients' absolute values sum to det(I + matrix), which is bounded by the product of its diagonal.
    bound = 2 * math.prod(1 + entry for entry in matrix.diagonal())
    primes, product = [], 1
    for prime in _primes_below(2 ** ((63 - (len(matrix) + 1).bit_length()) // 2)):
        primes.append(prime)
        if (product := product * prime) > bound:
            break

    coefficients, modulus = np.zeros(len(matrix) + 1, object), 1
    for prime, residues in zip(
        primes, _parallel_map(spark, partial(polynomial_modulo, matrix), primes)
    ):
        delta = (residues.astype(np.int64).astype(object) - coefficients) % prime
        coefficients += delta * pow(modulus, -1, prime) % prime * modulus
        modulus *= prime
    return [value - modulus if 2 * value > modulus else value for value in coefficients]


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Return the characteristic polynomial modulo `prime`, highest degree first.

    The prime must be small enough that row dot products do not overflow int64.
    """
    h = (matrix % prime).astype(np.int64)
    size = len(matrix)
    for row in range(1, size - 1):
        pivot = row + np.argmax(h[row:, row - 1] != 0)
        if h[pivot, row - 1]:
            h[[row, pivot]] = h[[pivot, row]]
            h[:, [row, pivot]] = h[:, [pivot, row]]
            factors = (
                h[row + 1 :, row - 1] * pow(int(h[row, row - 1]), -1, prime) % prime
            )
            h[row + 1 :] = (h[row + 1 :] - np.outer(factors, h[row])) % prime
            h[:, row] = (h[:, row] + h[:, row + 1 :] @ factors) % prime

    # Row m holds the characteristic polynomial of the leading m x m submatrix, lowest degree first.
    minors = np.zeros((size + 1, size + 1), np.int64)
    subdiagonals = np.zeros(0, np.int64)
    minors[0, 0] = 1
    for m in range(size):
        subdiagonals = np.append(subdiagonals * h[m, m - 1] % prime, 1)
        minors[m + 1] = (
            np.roll(minors[m], 1)
            - (h[: m + 1, m] * subdiagonals % prime) @ minors[: m + 1]
        ) % prime
    return minors[size, ::-1]


def largest_roots(polynomial: Sequence[int], count: int) -> list[Fraction]:
    """Return up to `count` largest positive roots of a monic polynomial whose roots are all real and non-negative.

    Uses bisection, searching the upper half first. Since all roots are real, Descartes' rule of signs gives
    the exact number above a point, with multiplicity. Once a root is isolated, a single sign check suffices.
    """
    root_sum = -sum(polynomial[1:2])
    roots = []
    intervals = [
        (
            Fraction(0),
            Fraction(2 ** root_sum.bit_length()),
            _count_sign_changes(polynomial),
            0,
        )
    ]
    while intervals and len(roots) < count:
        low, high, n_above_low, n_above_high = intervals.pop()
        n_inside = n_above_low - n_above_high
        mid = (low + high) / 2
        if n_inside == 0 or high - low <= low / 2**ROOT_BITS:
            roots += [mid] * n_inside
            continue
        shifted = _taylor_coefficients(polynomial, mid)
        n_above_mid = (
            _count_sign_changes(shifted)
            if n_inside > 1
            else n_above_high + (next(shifted) * (-1) ** n_above_high < 0)
        )
        intervals += [
            (low, mid, n_above_low, n_above_mid),
            (mid, high, n_above_mid, n_above_high),
        ]
    return roots[:count]


def null_vectors(matrix: np.ndarray, roots: Sequence[Fraction]) -> np.ndarray:
    """Return orthonormal eigenvectors for equal or nearly equal roots, each with its largest-magnitude entry positive."""
    eigenvectors, rng = [], np.random.default_rng(0)
    with localcontext(prec=GUARD_DIGITS + len(str(matrix.trace() // roots[-1]))):
        for root in roots:
            shift = Decimal(root.numerator) / root.denominator
            solve = _build_lu_solver(
                matrix - np.eye(len(matrix), dtype=object) * shift,
                shift.scaleb(-GUARD_DIGITS),
            )
            vector = np.array(list(map(Decimal, rng.normal(size=len(matrix)))))
            for _ in range(N_ITERATIONS):
                vector = solve(vector)
                vector = vector - sum(
                    basis_vector * (basis_vector @ vector)
                    for basis_vector in eigenvectors
                )
                vector = vector / (vector @ vector).sqrt().copy_sign(
                    max(vector, key=abs)
                )
            eigenvectors.append(vector)
    return np.array(eigenvectors, float)


def _build_lu_solver(
    matrix: np.ndarray, fallback_pivot: Decimal
) -> Callable[[np.ndarray], np.ndarray]:
    """LU-factorize the matrix in place with partial pivoting, and return a function that solves Ax = b."""
    permutation = np.arange(len(matrix))
    for i in range(len(matrix)):
        pivot = i + np.argmax(abs(matrix[i:, i]))
        matrix[[i, pivot]], permutation[[i, pivot]] = (
            matrix[[pivot, i]],
            permutation[[pivot, i]],
        )
        matrix[i, i] = matrix[i, i] or fallback_pivot
        matrix[i + 1 :, i] /= matrix[i, i]
        matrix[i + 1 :, i + 1 :] -= np.outer(matrix[i + 1 :, i], matrix[i, i + 1 :])

    def solve(values: np.ndarray) -> np.ndarray:
        values = values[permutation]
        for i in range(len(values)):
            values[i] -= matrix[i, :i] @ values[:i]
        for i in reversed(range(len(values))):
            values[i] = (values[i] - matrix[i, i + 1 :] @ values[i + 1 :]) / matrix[
                i, i
            ]
        return values

    return solve


def _taylor_coefficients(polynomial: Sequence[int], point: Fraction) -> Iterator[int]:
    """Yield positive multiples of the coefficients of p(x + point), lowest degree first."""
    remaining = [
        coefficient * point.denominator**i for i, coefficient in enumerate(polynomial)
    ]
    while remaining:
        remaining = list(
            accumulate(
                remaining, lambda acc, coefficient: acc * point.numerator + coefficient
            )
        )
        yield remaining.pop()


def _count_sign_changes(values: Iterator[int] | Sequence[int]) -> int:
    return sum(a != b for a, b in pairwise(value > 0 for value in values if value))


def _primes_below(limit: int) -> Iterator[int]:
    divisors = np.arange(3, math.isqrt(limit) + 1, 2)
    return (number for number in range(limit - 1, 0, -2) if (number % divisors).all())


def _parallel_map(
    spark: SparkSession, function: Callable[..., np.ndarray], arguments: Sequence
) -> list[np.ndarray]:
    """Apply a function to each argument on the executors, and return the results as flat arrays of doubles."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index in (index for batch in batches for index in batch["id"].to_pylist()):
            yield pa.record_batch(
                {
                    "id": [index],
                    "result": [function(arguments[index]).astype(float).ravel()],
                }
            )

    results = (
        spark.range(len(arguments))
        .mapInArrow(map_batches, "id long, result array<double>")
        .toArrow()
        .sort_by("id")
    )
    return [result.values.to_numpy() for result in results["result"]]
