"""Per-key sums that preserve the input columns, so partial aggregates can be re-aggregated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafit.functions.sql import quoted


def add_up(df: DataFrame, *keys: str) -> DataFrame:
    """Group by `keys` and sum all other columns, keeping their names."""
    value_columns = (quoted(name) for name in df.columns if name not in keys)
    return df.groupBy(*keys).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in value_columns)
    )
