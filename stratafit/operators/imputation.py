"""Mean imputation for numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafit.functions.numbers import finite_or_null


def impute_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null and non-finite values with the mean of the column's finite values in `df`.

    A column with no finite values stays null. All means are computed in a single pass.
    """
    values = [finite_or_null(name) for name in columns]
    [means] = df.agg(*map(F.avg, values)).collect()
    return df.withColumns(
        {
            name: F.coalesce(value, F.lit(mean))
            for name, value, mean in zip(columns, values, means)
        }
    )
