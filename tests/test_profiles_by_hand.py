"""Test profiles, frequency tables and log histograms against hand-computed, plain Python and pandas results."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from stratafit.operators.histograms import log_frequency_histogram
from stratafit.operators.profiling import (
    find_outliers,
    profile_schema,
    summarise_columns,
)
from stratafit.operators.ranking import factor_levels, rank_frequencies
from stratafit.operators.separation import class_separation
from stratafit.plans.patients import exploration as patient_jobs
from stratafit.plans.patients.preparation import DIAGNOSES
from stratafit.plans.ratings import exploration as rating_jobs
from stratafit.session import create_local_dataframe
from stratafit.sources.tables import MEASUREMENTS
from tests import brute_force
from tests.support import as_tuples, assert_same_rows, setting

DISABLE_PARTITION_COALESCING = ("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture(scope="module")
def patients(odd_dir) -> pd.DataFrame:
    """Load the edge-case patients with object dtype so that null and NaN stay distinct."""
    return pd.DataFrame(
        pq.read_table(odd_dir / "patients.parquet").to_pydict(), dtype=object
    )


@pytest.fixture(scope="module")
def ratings(odd_dir) -> pd.DataFrame:
    return (
        pq.read_table(odd_dir / "ratings.parquet")
        .to_pandas()
        .query("0.5 <= rating <= 5")
    )


@pytest.fixture(scope="module")
def movies(odd_dir) -> pd.DataFrame:
    return pq.read_table(odd_dir / "movies.parquet").to_pandas().set_index("movie_id")


def places(counts: Counter) -> dict:
    return {
        value: rank
        for rank, value in enumerate(
            sorted(counts, key=lambda value: (-counts[value], value)), 1
        )
    }


def expected_level_table(values) -> list[tuple]:
    counts = Counter(value for value in values if value is not None)
    levels = enumerate(sorted(counts.items()), 1)
    ranks = places(counts)
    return [
        (value, code, n, n / counts.total(), ranks[value])
        for code, (value, n) in levels
    ]


def expected_separation(a: list[float], b: list[float]) -> tuple:
    u_statistic = sum((x > y) + (x == y) / 2 for x, y in product(a, b))
    gaps = {
        v: abs(
            Fraction(sum(x <= v for x in a), len(a))
            - Fraction(sum(y <= v for y in b), len(b))
        )
        for v in a + b
    }
    threshold = min(gaps, key=lambda value: (-gaps[value], value))
    return (
        len(a),
        len(b),
        u_statistic / len(a) / len(b),
        float(gaps[threshold]),
        threshold,
    )


def test_log_histogram_matches_hand_computed_bins(spark):
    # Frequencies from 1 to 10^6 in four bins: centres at 10^0, 10^2, 10^4 and 10^6, and edges at 10, 1000 and 100,000.
    sizes = [1, 1, 9, 10, 11, 999, 1000, 100_001, 1_000_000]
    keys_df = create_local_dataframe(
        spark, zip([None, *range(8)], sizes), "key int, size int"
    )
    bins_df = log_frequency_histogram(
        keys_df.selectExpr("key", "explode(sequence(1, size))"), "key", n_bins=4
    )
    assert_same_rows(
        bins_df,
        [(0, 1.0, 4, 21), (1, 100.0, 3, 2010), (2, 1e4, 0, 0), (3, 1e6, 2, 1_100_001)],
    )


@pytest.mark.parametrize(("rarest", "base"), [(1, 2), (1, 3), (3, 2), (7, 3), (5, 2)])
def test_log_bins_include_upper_edge_despite_rounding_error(spark, rarest, base):
    # Even powers are the bin centres; odd powers are the upper edges.
    sizes = [rarest * base**power for power in range(9)]
    keys_df = create_local_dataframe(spark, enumerate(sizes), "key int, size int")
    bins_df = log_frequency_histogram(
        keys_df.selectExpr("key", "explode(sequence(1, size))"), "key", n_bins=5
    )
    expected = [
        (i, float(sizes[2 * i]), 2, sizes[2 * i] + sizes[2 * i + 1]) for i in range(4)
    ]
    assert_same_rows(bins_df, [*expected, (4, float(sizes[8]), 1, sizes[8])])


@pytest.mark.parametrize("kind", ["movie", "user"])
def test_activity_histograms_match_exact_arithmetic_binning(
    spark, odd_dir, ratings, kind
):
    sizes = ratings[f"{kind}_id"].value_counts().tolist()
    low = min(sizes)
    high = max(sizes)
    bins = [[] for _ in range(25)]
    for size in sizes:
        bins[
            next(
                i
                for i in range(25)
                if Fraction(size, low) ** 48 <= Fraction(high, low) ** (2 * i + 1)
            )
        ].append(size)
    expected = [
        (i, low * (high / low) ** (i / 24), len(values), sum(values))
        for i, values in enumerate(bins)
    ]
    assert_same_rows(
        getattr(rating_jobs, f"ratings_per_{kind}_histogram")(spark, odd_dir), expected
    )


def test_levels_and_rank_ties_are_ordered_by_code_point(spark):
    # The last two labels would sort in the opposite order in UTF-16.
    labels = ["", " a", "B", "Z", "a", "a ", "b", "é", "Ｈ", "\U0001f9b4"]
    values = [
        None,
        *(label for i, label in enumerate(labels) for _ in range(1 + i % 2 * (i < 8))),
    ]
    df = create_local_dataframe(
        spark, [(value,) for value in values], "label string"
    ).repartition(3)
    with setting(spark, *DISABLE_PARTITION_COALESCING):
        ranked = as_tuples(
            rank_frequencies(factor_levels(df, "label"), "label", "n").sort(
                "level_code"
            )
        )
    assert [(row[0], row[-1]) for row in ranked] == list(
        zip(labels, [5, 1, 6, 2, 7, 3, 8, 4, 9, 10])
    )
    assert_same_rows(ranked, expected_level_table(values))


def test_diagnosis_levels_match_reference_counts(spark, odd_dir, patients):
    assert_same_rows(
        patient_jobs.diagnosis_levels(spark, odd_dir),
        expected_level_table(patients.diagnosis),
    )


def test_genre_frequencies_match_reference_counts(spark, odd_dir, ratings, movies):
    genre_ratings = (
        ratings.join(movies.genres.fillna(""), "movie_id", "inner")
        .groupby("genres")
        .rating
    )
    counts = Counter(genre_ratings.size().to_dict())
    means = genre_ratings.mean()
    expected = [
        (name, n, n / counts.total(), places(counts)[name], means[name])
        for name, n in counts.items()
    ]
    actual_df = rating_jobs.genre_frequencies(spark, odd_dir)
    assert len(set(counts.values())) < len(counts)
    assert_same_rows(
        actual_df.select("genres", "n_ratings", "share", "place", "mean_rating"),
        expected,
    )


def test_most_rated_movies_match_reference_counts(spark, odd_dir, ratings, movies):
    ranks = places(Counter(ratings.movie_id))
    expected = [
        (
            ranks[movie],
            movie,
            movies.title.get(movie),
            len(group),
            group.user_id.nunique(),
            group.rating.mean(),
        )
        for movie, group in ratings.groupby("movie_id")
        if ranks[movie] <= 100
    ]
    assert_same_rows(rating_jobs.most_rated_movies(spark, odd_dir), expected)


def test_profiling_normalises_nans_and_signed_zeros(spark):
    values = [0.0, -0.0, math.nan, -math.nan, math.inf, None, None, 1.0, 4.0]
    df = create_local_dataframe(
        spark,
        zip(values, ["", " ", "a", "A", "a", None, "", "a ", "a"]),
        "x double, name string",
    )
    assert_same_rows(
        profile_schema(df),
        [("x", 1, "double", 9, 2, 5), ("name", 2, "string", 9, 1, 5)],
    )
    assert_same_rows(
        summarise_columns(df, ["x"]), [("x", 4, 0.0, 0.0, 0.5, 1.25, 1.75, 4.0)]
    )


def test_patient_structure_matches_pandas(spark, odd_dir, patients):
    expected = []
    for ordinal, ((name, column), dtype) in enumerate(
        zip(patients.items(), ["bigint", *["double"] * 6, "string"]), 1
    ):
        non_null = pd.Series([value for value in column if value is not None])
        expected.append(
            (
                name,
                ordinal,
                dtype,
                len(column),
                len(column) - len(non_null),
                non_null.nunique(dropna=False),
            )
        )
    assert_same_rows(patient_jobs.patient_structure(spark, odd_dir), expected)


def test_patient_summary_matches_pandas(spark, odd_dir):
    summary = (
        brute_force.patient_sets(odd_dir)[0][list(MEASUREMENTS)]
        .describe()
        .T.astype({"count": int})
    )
    expected = summary[
        ["count", "min", "25%", "50%", "mean", "75%", "max"]
    ].itertuples()
    assert_same_rows(patient_jobs.patient_summary(spark, odd_dir), expected)


def test_patient_long_form_matches_pandas_exactly(spark, odd_dir, patients):
    melted = patients.melt(["patient_id", "diagnosis"])[
        ["patient_id", "variable", "diagnosis", "value"]
    ]
    actual = as_tuples(patient_jobs.patient_long_form(spark, odd_dir))
    assert {"None", "nan", "-0.0", "-inf"} <= {repr(row[-1]) for row in actual}
    assert sorted(map(repr, actual)) == sorted(
        map(repr, melted.itertuples(index=False, name=None))
    )


def test_patient_outlier_points_match_pandas(spark, odd_dir, patients):
    expected = []
    for name in MEASUREMENTS:
        values = patients[name].astype(float).loc[np.isfinite]
        q1, q3 = values.quantile([0.25, 0.75])
        low = q1 - 1.5 * (q3 - q1)
        high = q3 + 1.5 * (q3 - q1)
        for index, value in values[~values.between(low, high)].items():
            fence = ("low", low) if value < low else ("high", high)
            expected.append(
                (
                    patients.patient_id[index],
                    name,
                    patients.diagnosis[index],
                    value,
                    *fence,
                )
            )
    assert {row[4] for row in expected} == {"low", "high"}
    assert_same_rows(patient_jobs.patient_outlier_points(spark, odd_dir), expected)


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    # The quartiles of the nine finite values are 2 and 4, so the IQR fences are -1 and 7.
    values = [-1.5, -1.0, 2.0, 3.0, 3.0, 3.0, 4.0, 7.0, 7.5, math.nan, math.inf, None]
    actual_df = find_outliers(
        create_local_dataframe(spark, enumerate(values), "id int, x double"),
        ["id"],
        ["x"],
    )
    assert_same_rows(
        actual_df.select("id", "measured", "side", "fence"),
        [(0, -1.5, "low", -1.0), (8, 7.5, "high", 7.0)],
    )


def test_class_separation_matches_hand_computed_values(spark):
    values = {
        "a": [1, 2, 3, None],
        "b": [2, 4, math.nan],
        "c": [0.0, 5],
        "d": [-0.0, 5],
        "e": [],
        None: [-9],
    }
    df = create_local_dataframe(
        spark,
        [(name, x) for name, xs in values.items() for x in xs],
        "value string, x double",
    )
    actual = {
        row[1] + row[2]: row[3:]
        for row in as_tuples(class_separation(df, ["x"], "value", "abcde"))
    }
    assert len(actual) == 10
    assert actual["ab"] == (3, 2, 0.25, 0.5, 3.0)
    assert actual["ac"] == (3, 2, 0.5, 0.5, 0.0)
    assert actual["cd"] == (2, 2, 0.5, 0.0, 0.0)
    assert actual["ae"] == (3, 0, None, None, None)


def test_class_separation_matches_brute_force_across_range_partitions(spark, odd_dir):
    by_class = dict(list(brute_force.patient_sets(odd_dir)[0].groupby("diagnosis")))
    expected = [
        (
            name,
            a,
            b,
            *expected_separation(
                by_class[a][name].tolist(), by_class[b][name].tolist()
            ),
        )
        for name, (a, b) in product(MEASUREMENTS, combinations(DIAGNOSES, 2))
    ]
    with setting(spark, *DISABLE_PARTITION_COALESCING), setting(
        spark, "spark.sql.shuffle.partitions", 17
    ):
        assert_same_rows(
            patient_jobs.measurement_class_separation(spark, odd_dir), expected
        )
