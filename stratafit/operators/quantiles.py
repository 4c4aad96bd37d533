"""Exact quantiles without sorting the rows or collecting the values in one task.

The first pass builds a fine-grained histogram of each column. Each later pass subdivides the bin that
contains a target rank, until it holds a single distinct value. Only per-bin aggregates leave the
tasks. A column with a few distinct values takes one pass, and a trillion distinct values take five.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafit.functions.numbers import is_finite
from stratafit.functions.sql import quoted
from stratafit.session import create_local_dataframe

QUARTILES = (0.25, 0.5, 0.75)

# Logarithmic bins do not need the value range in advance. Fewer than 200,000 bins cover all doubles.
_INITIAL_BIN_SQL = "floor(signum(value) * log1p(abs(value)) * 128)"
_REFINED_BIN_SQL = "floor((value - low) / (high - low) * 4096)"


@dataclass(frozen=True)
class Distribution:
    """Summary statistics of a column's finite values. `n_up_to` counts those at or below each quantile."""

    n: int
    minimum: float | None
    mean: float | None
    maximum: float | None
    quantiles: tuple[float | None, ...]
    n_up_to: tuple[int, ...]


class _ValueRange(NamedTuple):
    """The values of a column from `low` to `high`, with ranks `n_below` + 1 to `n_up_to`."""

    column_no: int
    low: float
    high: float
    n_below: int
    n_up_to: int


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float] = QUARTILES
) -> dict[str, Distribution]:
    """Summarise each column's finite values, interpolating quantiles at position 1 + (n - 1)p."""
    cast_exprs = ", ".join(f"double({quoted(name)})" for name in columns)
    values = df.selectExpr(f"posexplode(array({cast_exprs})) AS (column_no, value)")
    values = values.where(is_finite("value"))
    histograms = _collect_histograms(values, "column_no", _INITIAL_BIN_SQL)

    ranges = {
        (column_no, rank): _find_range_for_rank(bins, column_no, rank)
        for column_no, bins in histograms.items()
        for p in probabilities
        for rank in _interpolation_ranks(int(bins["n"].sum()), p)[:2]
    }
    while any(value_range.low < value_range.high for value_range in ranges.values()):
        ranges = _refine_ranges(values, ranges)

    empty_distribution = Distribution(
        0, None, None, None, (None,) * len(probabilities), (0,) * len(probabilities)
    )
    distributions = {
        column_no: _build_distribution(bins, column_no, ranges, probabilities)
        for column_no, bins in histograms.items()
    }
    return {
        name: distributions.get(column_no, empty_distribution)
        for column_no, name in enumerate(columns)
    }


def _interpolation_ranks(n: int, probability: float) -> tuple[int, int, float]:
    position = 1 + (n - 1) * probability
    return math.floor(position), math.ceil(position), position - math.floor(position)


def _collect_histograms(
    values: DataFrame, group_column: str, bin_expr: str
) -> dict[int, pd.DataFrame]:
    bins = values.groupBy(group_column, F.expr(f"{bin_expr} AS bin_no")).agg(
        F.expr("count(*) AS n"),
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
        F.expr("sum(value) AS total"),
    )
    sorted_bins = bins.toArrow().to_pandas().sort_values("bin_no")
    return {int(key): group for key, group in sorted_bins.groupby(group_column)}


def _find_range_for_rank(
    bins: pd.DataFrame, column_no: int, rank: int, n_below: int = 0
) -> _ValueRange:
    cumulative_counts = n_below + bins["n"].to_numpy().cumsum()
    i = cumulative_counts.searchsorted(rank)
    low, high, n = (bins[name].iat[i].item() for name in ("low", "high", "n"))
    return _ValueRange(
        column_no, low, high, int(cumulative_counts[i]) - n, int(cumulative_counts[i])
    )


def _refine_ranges(
    values: DataFrame, ranges: dict[tuple[int, int], _ValueRange]
) -> dict[tuple[int, int], _ValueRange]:
    unresolved = sorted(
        {
            value_range
            for value_range in ranges.values()
            if value_range.low < value_range.high
        }
    )
    bounds = create_local_dataframe(
        values.sparkSession,
        [
            (range_no, value_range.column_no, value_range.low, value_range.high)
            for range_no, value_range in enumerate(unresolved)
        ],
        "span_no int, column_no int, low double, high double",
    )
    values_in_range = values.join(F.broadcast(bounds), "column_no").where(
        "value BETWEEN low AND high"
    )
    histograms = _collect_histograms(values_in_range, "span_no", _REFINED_BIN_SQL)
    return ranges | {
        (column_no, rank): _find_range_for_rank(
            histograms[unresolved.index(value_range)],
            column_no,
            rank,
            value_range.n_below,
        )
        for (column_no, rank), value_range in ranges.items()
        if value_range in unresolved
    }


def _build_distribution(
    bins: pd.DataFrame,
    column_no: int,
    ranges: dict[tuple[int, int], _ValueRange],
    probabilities: Sequence[float],
) -> Distribution:
    n = int(bins["n"].sum())
    quantiles, cumulative_counts = [], []
    for probability in probabilities:
        lower_rank, upper_rank, weight = _interpolation_ranks(n, probability)
        lower = ranges[column_no, lower_rank]
        upper = ranges[column_no, upper_rank]
        value = (
            lower.low
            if lower.low == upper.low
            else (1 - weight) * lower.low + weight * upper.low
        )
        quantiles.append(value)
        cumulative_counts.append(upper.n_up_to if value >= upper.low else lower.n_up_to)
    return Distribution(
        n=n,
        minimum=float(bins["low"].iat[0]),
        mean=float(bins["total"].sum()) / n,
        maximum=float(bins["high"].iat[-1]),
        quantiles=tuple(quantiles),
        n_up_to=tuple(cumulative_counts),
    )
