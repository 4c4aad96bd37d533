"""PCA whitening of integer vectors: centre them, project onto the principal axes and scale to unit variance.

Tasks sum outer products in exact integer arithmetic, so the scatter matrix does not depend on
partitioning and a common offset in the vectors causes no loss of precision. Only these partial sums
are shuffled. Their number grows with the square of the dimension, not with the row count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratafit.llm.arrays import pack_lists, pack_struct, to_padded_matrix
from stratafit.llm.exact_spectrum import leading_eigenpairs
from stratafit.llm.texts import (
    make_blockwise_udf,
    limit_arrow_batch_size,
    with_struct_fields,
)
from stratafit.session import create_local_dataframe
from stratafit.storage.tables import OutputFolder

# Entries are split into limbs so that doubles can sum ROWS_PER_PRODUCT limb products without rounding.
LIMB_BITS = 21
ROWS_PER_PRODUCT = 2 ** (53 - 2 * LIMB_BITS)
# Partial sums are shuffled as digits of this many bits, so that Spark can aggregate them across tasks as longs.
DIGIT_BITS = 32

_MODEL_SCHEMA = "n long, sums array<decimal(38)>, variances array<double>, trace double, axes array<array<double>>"


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening model: the vector count `n`, their `sums`, and the covariance's top eigenvalues and trace.

    `axes` holds a unit eigenvector for each positive variance; repeated eigenvalues get an arbitrary
    orthonormal basis. Vectors that are null or contain a null are ignored, and shorter ones are zero-padded.
    """

    n: int
    sums: list[int]
    variances: list[float]
    trace: float
    axes: list[list[float]]

    @classmethod
    def fit(
        cls, df: DataFrame, n_components: int = 8, vector_col: str = "embedding"
    ) -> WhiteningModel:
        """Fit `n_components` principal components on all rows, capped at the vector dimension.

        Rows are not deduplicated, and other columns are ignored. Empty input produces no components.
        """
        spark = df.sparkSession
        limit_arrow_batch_size(spark)
        valid_df = df.select(
            _complete_vector_or_null(vector_col).alias("vector")
        ).dropna()
        digits_df = valid_df.mapInArrow(
            _sum_outer_products, "row long, column long, place long, digit long"
        )
        totals = (
            digits_df.groupBy("row", "column", "place").agg(F.sum("digit")).toArrow()
        )
        row, column, place, digit = (values.to_numpy() for values in totals.columns)
        gram = np.zeros((column.max(initial=0) + 1,) * 2, object)
        np.add.at(
            gram,
            (row, column),
            digit.astype(object) << DIGIT_BITS * place.astype(object),
        )
        gram += np.triu(gram, 1).T

        n, sums = gram[0, 0], gram[0, 1:]
        scatter = n * gram[1:, 1:] - np.outer(sums, sums)
        eigvals, axes = leading_eigenpairs(spark, scatter, n_components)
        variances = [float(eigval / n**2) for eigval in eigvals] + [0.0] * (
            min(n_components, len(sums)) - len(eigvals)
        )
        return cls(
            n,
            sums.tolist(),
            variances,
            sum(scatter.diagonal()) / max(n**2, 1),
            axes.tolist(),
        )

    @property
    def explained(self) -> list[float | None]:
        """The explained variance ratio of each component; entries are None if all vectors are equal."""
        return [
            variance / self.trace if self.trace else None for variance in self.variances
        ]

    def transform(self, df: DataFrame, vector_col: str = "embedding") -> DataFrame:
        """Add `whitened`, with one entry per component, and `deviation`, replacing columns of those names.

        A zero-variance component cannot be scaled and is null. `deviation` is the exact sum of
        (n * entry - sum)^2, or null if it overflows a long. Both columns are null if the vector is null
        or contains a null. Rows are transformed independently, and empty input produces empty output.
        """
        project_udf = make_blockwise_udf(
            df.sparkSession, self._project, "whitened array<double>, deviation long"
        )
        vector = _complete_vector_or_null(vector_col)
        return with_struct_fields(df, F.when(vector.isNotNull(), project_udf(vector)))

    def save(self, folder: OutputFolder) -> None:
        """Write the model to the `whitening` table."""
        folder.write(
            "whitening",
            create_local_dataframe(folder.spark, [astuple(self)], _MODEL_SCHEMA),
        )

    @classmethod
    def load(cls, folder: OutputFolder) -> WhiteningModel:
        """Load a saved model."""
        n, sums, *spectrum = folder.read("whitening").first()
        return cls(n, list(map(int, sums)), *spectrum)

    def _project(self, vectors: pa.Array) -> pa.Array:
        matrix = to_padded_matrix(vectors, len(self.sums))
        n = max(self.n, 1)
        sums = self.sums + [0] * (matrix.shape[1] - len(self.sums))
        mean_floors, remainders = (
            np.array([divmod(total, n) for total in sums], np.int64).reshape(-1, 2).T
        )
        # int64 arithmetic wraps around, so any result that fits is exact. Use doubles to detect overflow.
        exact = matrix - mean_floors
        approx = matrix - mean_floors.astype(float)
        centred = np.where(np.abs(approx) < 2.0**62, exact, approx) - remainders / n
        deviations = ((self.n * exact - remainders) ** 2).sum(axis=1)
        overflow_mask = (((self.n * centred) ** 2).sum(axis=1) > 1.5 * 2.0**63) | (
            deviations < 0
        )

        n_axes = len(self.axes)
        whitened = np.full((len(matrix), len(self.variances)), np.nan)
        axes = np.reshape(self.axes, (n_axes, len(self.sums)))
        whitened[:, :n_axes] = (
            centred[:, : len(self.sums)] @ axes.T / np.sqrt(self.variances[:n_axes])
        )
        offsets = np.arange(len(matrix) + 1) * len(self.variances)
        return pack_struct(
            whitened=pack_lists(pa.array(whitened.ravel(), from_pandas=True), offsets),
            deviation=pa.array(deviations, mask=overflow_mask),
        )


def identity_error(df: DataFrame, vector_col: str = "whitened") -> float:
    """Return the largest absolute entry of (covariance - identity), ignoring nulls; 0 if there are no values."""
    vector = F.col("vector")
    exploded_df = df.select(F.col(vector_col).alias("vector")).select(
        vector, F.posexplode(vector).alias("i", "a")
    )
    pairs_df = exploded_df.selectExpr(
        "i", "a", "posexplode(slice(vector, 1, i + 1)) AS (j, b)"
    )
    errors_df = pairs_df.groupBy("i", "j").agg(
        F.expr("abs(covar_pop(a, b) - int(i = j)) AS error")
    )
    return errors_df.agg(F.max("error")).first()[0] or 0.0


def _complete_vector_or_null(vector_col: str) -> Column:
    vector = F.col(vector_col).cast("array<long>")
    return F.when(~F.exists(vector, F.isnull), vector)


def _sum_outer_products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle of sum(v v') as digits, prepending 1 to each v to include the count and sums."""
    total = np.zeros((1, 1), object)
    for batch in batches:
        matrix = np.insert(
            to_padded_matrix(batch["vector"], len(total) - 1), 0, 1, axis=1
        )
        gram = _exact_gram_matrix(matrix)
        gram[: len(total), : len(total)] += total
        total = gram
    row, column = np.triu_indices(len(total))
    remaining, place = total[row, column], 0
    while remaining.any():
        digits = np.sign(remaining) * (abs(remaining) % 2**DIGIT_BITS)
        places = np.full(len(row), place)
        yield pa.record_batch(
            [row, column, places, digits.astype(np.int64)],
            ["row", "column", "place", "digit"],
        )
        remaining = (remaining - digits) >> DIGIT_BITS
        place = place + 1


def _exact_gram_matrix(matrix: np.ndarray) -> np.ndarray:
    """Compute `matrix.T @ matrix` exactly for an int64 matrix, as Python integers."""
    limbs = []
    while (
        matrix.min(initial=0) < -(2**LIMB_BITS) or matrix.max(initial=0) > 2**LIMB_BITS
    ):
        limbs.append((matrix & 2**LIMB_BITS - 1).astype(float))
        matrix = matrix >> LIMB_BITS
    limbs.append(matrix.astype(float))
    total = np.zeros((matrix.shape[1],) * 2, object)
    for start in range(0, len(matrix), ROWS_PER_PRODUCT):
        rows = slice(start, start + ROWS_PER_PRODUCT)
        for (i, left), (j, right) in product(enumerate(limbs), repeat=2):
            total += (left[rows].T @ right[rows]).astype(np.int64).astype(
                object
            ) << LIMB_BITS * (i + j)
    return total
