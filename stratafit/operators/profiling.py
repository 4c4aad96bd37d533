"""Data profiling and summary tables for box, scatter-matrix and parallel-coordinate plots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafit.functions.numbers import finite_or_null, is_finite
from stratafit.functions.sql import double, quoted, text, format_string_literals
from stratafit.operators.quantiles import exact_quantiles
from stratafit.session import create_local_dataframe

# Box-plot fences lie this many interquartile ranges outside the box.
FENCE_FACTOR = 1.5
SCATTER_BINS = 20


def melt(df: DataFrame, id_columns: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Unpivot `columns` into rows of the id columns, `variable` and `measured`. Nulls are kept."""
    return df.unpivot(
        list(map(quoted, id_columns)),
        list(map(quoted, columns)),
        "variable",
        "measured",
    )


def profile_schema(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type and exact row, null and distinct counts."""
    profile_structs = ", ".join(
        f"""named_struct(
            'column_name', {text(name)}, 'column_no', {column_no}, 'data_type', {text(data_type)},
            'n_rows', count(*), 'n_null', count(*) - count({quoted(name)}),
            'n_distinct', count(DISTINCT {quoted(name)}))"""
        for column_no, (name, data_type) in enumerate(df.dtypes, 1)
    )
    return df.selectExpr(f"array({profile_structs}) AS columns").selectExpr(
        "inline(columns)"
    )


def count_distinct_values(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return one row with `n_rows` and each column's distinct count, aliased to its key. Null counts as a value."""
    count_exprs = (
        f"count(DISTINCT {quoted(column)}) + int(count(*) > count({quoted(column)})) AS {quoted(alias)}"
        for alias, column in columns.items()
    )
    return df.selectExpr("count(*) AS n_rows", *count_exprs)


def summarise_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with the count, range, exact quartiles and mean of its finite values."""
    summaries = []
    for name, stats in exact_quantiles(df, columns).items():
        q1, median, q3 = stats.quantiles
        summaries.append(
            (name, stats.n, stats.minimum, q1, median, stats.mean, q3, stats.maximum)
        )
    return create_local_dataframe(
        df.sparkSession,
        summaries,
        "variable string, n bigint, minimum double, q1 double, median double, mean double, "
        "q3 double, maximum double",
    )


def box_statistics(
    df: DataFrame, columns: Sequence[str], stages: Mapping[str, str]
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for each column and stage.

    `stages` maps each stage name to an SQL predicate that selects its rows. All stages share the same scans.
    """
    series = {
        f"{stage}/{column}": (stage, column) for stage in stages for column in columns
    }
    series_df = df.selectExpr(
        *(
            f"CASE WHEN {stages[stage]} THEN {quoted(column)} END AS {quoted(name)}"
            for name, (stage, column) in series.items()
        )
    )
    summary_df = _summarise_with_fences(series_df, list(series))
    within_fences = "measured BETWEEN low_fence AND high_fence"
    whiskers = (
        _melt_with_fences(series_df, [], list(series), summary_df)
        .groupBy("variable")
        .agg(
            F.expr(f"min(measured) FILTER (WHERE {within_fences}) AS whisker_low"),
            F.expr(f"max(measured) FILTER (WHERE {within_fences}) AS whisker_high"),
            F.expr(f"count_if(NOT {within_fences}) AS n_outliers"),
        )
    )
    series_lookup = create_local_dataframe(
        df.sparkSession,
        [(name, *parts) for name, parts in series.items()],
        "variable string, stage string, column_name string",
    )
    return (
        summary_df.join(series_lookup, "variable")
        .join(whiskers, "variable", "left")
        .selectExpr(
            "stage",
            "column_name AS variable",
            *("n", "q1", "median", "q3", "whisker_low", "whisker_high"),
            "coalesce(n_outliers, 0) AS n_outliers",
        )
    )


def find_outliers(
    df: DataFrame, id_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per value outside the box-plot fences, with its `side` and the `fence` it exceeds."""
    return (
        _melt_with_fences(df, id_columns, columns, _summarise_with_fences(df, columns))
        .filter("measured NOT BETWEEN low_fence AND high_fence")
        .selectExpr(
            "* EXCEPT (low_fence, high_fence)",
            "if(measured < low_fence, 'low', 'high') AS side",
            "if(measured < low_fence, low_fence, high_fence) AS fence",
        )
    )


def scatter_cells(
    df: DataFrame, columns: Sequence[str], label: str, n_bins: int = SCATTER_BINS
) -> DataFrame:
    """Compute an `n_bins` by `n_bins` histogram per label and column pair, using rows whose values are all finite."""
    df = df.filter(is_finite(*columns))
    bin_exprs = (
        f"int(least(coalesce(floor(try_divide({n_bins} * ({quoted(name)} - {low}), {extent})), 0), "
        f"{n_bins - 1})) AS {quoted(name)}"
        for name, (low, extent) in _get_column_ranges(df, columns).items()
    )
    pairs = [
        f"{text(x)}, {text(y)}, {quoted(x)}, {quoted(y)}"
        for x, y in combinations(columns, 2)
    ]
    cell_keys = ["x_variable", "y_variable", "x_bin", "y_bin"]
    return (
        df.selectExpr(quoted(label), *bin_exprs)
        .selectExpr(
            f"stack({len(pairs)}, {', '.join(pairs)}) AS ({', '.join(cell_keys)})",
            quoted(label),
        )
        .groupBy(*cell_keys, label)
        .agg(F.expr("count(*) AS n"))
    )


def correlations(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute the Pearson `correlation` of each column pair per label; null if either column is constant."""
    pair_structs = ", ".join(
        f"""named_struct('x_variable', {text(x)}, 'y_variable', {text(y)}, 'n', count(*), 'correlation',
            try_divide(covar_pop({quoted(x)}, {quoted(y)}), stddev_pop({quoted(x)}) * stddev_pop({quoted(y)})))"""
        for x, y in combinations(columns, 2)
    )
    per_label = (
        df.filter(is_finite(*columns))
        .groupBy(label)
        .agg(F.expr(f"array({pair_structs}) AS pairs"))
    )
    return per_label.selectExpr(quoted(label), "inline(pairs)")


def parallel_coordinates(
    df: DataFrame, id_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Min-max scale `columns` and unpivot them to long format. `scaled` is null for constant columns."""
    scaled_df = df.selectExpr(
        *map(quoted, id_columns),
        *(
            f"try_divide({quoted(name)} - {low}, {extent}) AS {quoted(name)}"
            for name, (low, extent) in _get_column_ranges(df, columns).items()
        ),
    )
    return melt(scaled_df, id_columns, columns).selectExpr(
        "* EXCEPT (measured)",
        f"int(array_position(array({format_string_literals(columns)}), variable)) AS axis_no",
        "measured AS scaled",
    )


def _get_column_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[str, str]]:
    """Return the minimum and range (max - min) of each column's finite values as SQL literals."""
    values = [finite_or_null(name) for name in columns]
    [(lows, highs)] = df.agg(
        F.array(*map(F.min, values)), F.array(*map(F.max, values))
    ).collect()
    return {
        name: (double(low), double(None if low is None else high - low))
        for name, low, high in zip(columns, lows, highs)
    }


def _summarise_with_fences(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    fence_offset = f"{double(FENCE_FACTOR)} * (q3 - q1)"
    return summarise_columns(df, columns).selectExpr(
        "*", f"q1 - {fence_offset} AS low_fence", f"q3 + {fence_offset} AS high_fence"
    )


def _melt_with_fences(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    summary_df: DataFrame,
) -> DataFrame:
    fences = F.broadcast(summary_df.select("variable", "low_fence", "high_fence"))
    return (
        melt(df, id_columns, columns)
        .filter(is_finite("measured"))
        .join(fences, "variable")
    )
