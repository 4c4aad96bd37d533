"""Histogram tables. Empty bins are included, so the results can be plotted directly."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafit.functions.numbers import is_finite
from stratafit.functions.sql import double, quoted
from stratafit.session import create_local_dataframe
from stratafit.storage.scratch import materialize

LOG_BINS = 25

# (limit, step) pairs, as multiples of a power of ten. A raw width rounds to the first step whose limit it is within.
_NICE_BIN_WIDTHS = (
    (Decimal("1.4"), 1),
    (Decimal("2.8"), 2),
    (Decimal(7), 5),
    (Decimal(10), 10),
)


def compute_nice_bin_edges(minimum: float, maximum: float, n: int) -> list[float]:
    """Return edges for about log2(n) + 1 bins (Sturges' rule) of width 1, 2 or 5 times a power of ten."""
    if minimum == maximum:
        return [minimum, maximum]
    low = Decimal(repr(minimum))
    high = Decimal(repr(maximum))
    raw_width = (high - low) / ((n - 1).bit_length() + 1)
    magnitude = Decimal(1).scaleb(raw_width.adjusted())
    width = magnitude * next(
        step for limit, step in _NICE_BIN_WIDTHS if raw_width <= limit * magnitude
    )
    return [
        float(i * width)
        for i in range(math.floor(low / width), math.ceil(high / width) + 1)
    ]


def histogram(
    df: DataFrame, column: str, edges: Sequence[float] | None = None
) -> DataFrame:
    """Count finite values in right-closed bins. The first bin also includes its lower edge.

    `edges` defaults to round numbers that span the data. Values outside explicit edges are not counted.
    """
    values = df.filter(is_finite(column)).selectExpr(
        f"double({quoted(column)}) AS value"
    )
    if edges is None:
        [(minimum, maximum, n)] = values.selectExpr(
            "min(value)", "max(value)", "count(*)"
        ).collect()
        edges = compute_nice_bin_edges(minimum, maximum, n) if n else []
    bins = create_local_dataframe(
        df.sparkSession,
        [
            (bin_no, lower, upper, 0)
            for bin_no, (lower, upper) in enumerate(pairwise(edges), 1)
        ],
        "bin_no int, lower_edge double, upper_edge double, n bigint",
    )
    if not edges:
        return bins
    when_clauses = " ".join(
        f"WHEN value <= {double(edge)} THEN {i}" for i, edge in enumerate(edges[1:], 1)
    )
    counts = (
        values.filter(f"value BETWEEN {double(edges[0])} AND {double(edges[-1])}")
        .groupBy(F.expr(f"CASE {when_clauses} END AS bin_no"))
        .agg(F.expr("count(*) AS n"))
    )
    return _fill_bins(bins, counts)


def log_frequency_histogram(
    df: DataFrame, key: str, n_bins: int = LOG_BINS
) -> DataFrame:
    """Bin keys by the logarithm of their row count, returning `bin_no`, `centre`, `n_keys` and `n_rows`.

    The first and last bins are centred on the least and most frequent keys. Bins are right-closed.
    """
    key_sizes = df.groupBy(key).agg(F.expr("count(*) AS size"))
    size_counts = materialize(
        key_sizes.groupBy("size").agg(F.expr("count(*) AS n_keys"))
    )
    [(low, high)] = size_counts.selectExpr("min(size)", "max(size)").collect()
    schema = "bin_no int, centre double, n_keys bigint, n_rows bigint"
    if low is None:
        return create_local_dataframe(df.sparkSession, [], schema)

    empty_bins = [
        (i, low * (high / low) ** (i / (n_bins - 1)), 0, 0)
        for i in range(n_bins if high > low else 1)
    ]
    when_clauses = " ".join(
        f"WHEN size <= {size} THEN {i}"
        for i, size in enumerate(_log_bin_upper_bounds(low, high, n_bins))
    )
    counts = size_counts.groupBy(F.expr(f"CASE {when_clauses} END AS bin_no")).agg(
        F.expr("sum(n_keys) AS n_keys"), F.expr("sum(n_keys * size) AS n_rows")
    )
    return _fill_bins(
        create_local_dataframe(df.sparkSession, empty_bins, schema), counts
    )


def _log_bin_upper_bounds(low: int, high: int, n_bins: int) -> list[int]:
    """Return the largest size in each log bin. Uses integers, as a floating-point log can round across an edge."""
    power = 2 * (n_bins - 1)
    edges = (
        low ** (power - half_bins) * high**half_bins for half_bins in range(1, power, 2)
    )
    return [
        *(
            bisect_right(range(1, high + 1), edge, key=lambda size: size**power)
            for edge in edges
        ),
        high,
    ]


def _fill_bins(empty_bins: DataFrame, counts: DataFrame) -> DataFrame:
    grouped = empty_bins.unionByName(counts, allowMissingColumns=True).groupBy("bin_no")
    return grouped.agg(
        *(F.expr(f"max({name}) AS {name}") for name in empty_bins.columns[1:])
    )
