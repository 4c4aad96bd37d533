"""Test histograms, box plot statistics and sketches."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest

from stratafit.operators.histograms import (
    histogram,
    log_frequency_histogram,
    compute_nice_bin_edges,
)
from stratafit.operators.profiling import (
    box_statistics,
    count_distinct_values,
    parallel_coordinates,
    scatter_cells,
)
from stratafit.operators.sketches import distinct_sketches, estimate_distinct
from stratafit.plans.patients.exploration import (
    approx_patient_quartiles,
    patient_correlations,
)
from stratafit.plans.ratings.exploration import (
    approx_distinct_by_year,
    approx_frequent_keys,
)
from stratafit.plans.ratings.preparation_sql import RATING_YEAR
from stratafit.session import create_local_dataframe
from stratafit.sources.tables import MEASUREMENTS
from stratafit.storage.tables import OutputFolder
from tests import brute_force
from tests.support import as_tuples, assert_same_rows, run_sql, sample_dir


def column(spark, values):
    return create_local_dataframe(spark, [(value,) for value in values], "x double")


@pytest.mark.parametrize(
    ("minimum", "maximum", "n", "edges"),
    [
        (0.5, 5.0, 100, [i / 2 for i in range(1, 11)]),
        (0.5, 5.0, 10**7, [i / 5 for i in range(2, 26)]),
        (0.0, 2.8, 2, [0.0, 1.0, 2.0, 3.0]),
        (-15.0, 130.0, 2, [-100.0, 0.0, 100.0, 200.0]),
        (3.0, 3.0, 9, [3.0, 3.0]),
    ],
)
def test_bin_edges_are_round_numbers(minimum, maximum, n, edges):
    assert compute_nice_bin_edges(minimum, maximum, n) == edges


def test_bins_are_right_closed_and_first_bin_includes_lower_edge(spark):
    bins_df = histogram(column(spark, [0, 1, 2, 7, None]), "x", edges=[0, 1, 2, 3])
    assert_same_rows(bins_df, [(1, 0.0, 1.0, 2), (2, 1.0, 2.0, 1), (3, 2.0, 3.0, 0)])


def test_equal_values_produce_single_bin(spark):
    assert_same_rows(histogram(column(spark, [3, 3]), "x"), [(1, 3.0, 3.0, 2)])
    assert_same_rows(
        log_frequency_histogram(column(spark, [1, 1, 2, 2]), "x"), [(0, 2.0, 2, 4)]
    )


def test_whiskers_end_at_most_extreme_values_within_iqr_fences(spark):
    stats_df = box_statistics(
        column(spark, [1, 2, 3, 4, 5, 100]), ["x"], {"all": "true", "none": "x < 0"}
    )
    assert_same_rows(
        stats_df,
        [
            ("all", "x", 6, 2.25, 3.5, 4.75, 1.0, 5.0, 1),
            ("none", "x", 0, *[None] * 5, 0),
        ],
    )


def test_null_counts_as_one_distinct_value(spark):
    assert as_tuples(
        count_distinct_values(column(spark, [1, None, None, 3]), {"n_values": "x"})
    ) == [(4, 3)]


def test_constant_column_scales_to_null_and_has_single_bin(spark):
    df = create_local_dataframe(
        spark, [(1, 5.0, 0.0), (2, 5.0, 8.0)], "id int, x double, y double"
    )
    scaled_df = parallel_coordinates(df, ["id"], ["x", "y"])
    assert_same_rows(
        scaled_df,
        [(1, "x", 1, None), (2, "x", 1, None), (1, "y", 2, 0.0), (2, "y", 2, 1.0)],
    )
    assert_same_rows(
        scatter_cells(df, ["x", "y"], "id"),
        [("x", "y", 0, 0, 1, 1), ("x", "y", 0, 19, 2, 1)],
    )


def test_yearly_sketches_are_within_tolerance_and_merge_across_years(spark, tmp_path):
    def get_exact_counts(group_expr, condition="true"):
        return as_tuples(
            run_sql(
                f"""SELECT {group_expr}, count(*), count(DISTINCT user_id), count(DISTINCT movie_id),
                           count(DISTINCT (user_id, movie_id))
                    FROM (SELECT *, {RATING_YEAR} AS year FROM ratings) WHERE year > 0 AND {condition} GROUP BY 1""",
                sample_dir("sf0.01"),
            )
        )

    estimates = as_tuples(
        approx_distinct_by_year(spark, sample_dir("sf0.01"), tmp_path)
    )
    sketches_df = (
        OutputFolder(spark, tmp_path).read("yearly_sketches").where("year < 2015")
    )
    estimates += as_tuples(
        estimate_distinct(sketches_df, ["n_users", "n_movies", "n_pairs"]).selectExpr(
            "'span'", "*"
        )
    )
    exact_counts = (
        get_exact_counts("year::TEXT")
        + get_exact_counts("'all'")
        + get_exact_counts("'span'", "year < 2015")
    )
    for estimate, expected in zip(sorted(estimates), sorted(exact_counts), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_distinct_estimate_ignores_duplicates_and_row_order(spark):
    ids_df = spark.range(0, 50_000, numPartitions=1)
    original_estimate, shuffled_estimate = (
        estimate_distinct(distinct_sketches(df, [], {"n": ["id"]}), ["n"]).first().n
        for df in (ids_df, ids_df.union(ids_df).repartition(3))
    )
    assert original_estimate == shuffled_estimate


def test_finds_all_frequent_keys(spark, odd_dir):
    counts_sql = " UNION ALL ".join(
        f"""SELECT '{kind}' AS kind, {kind}_id AS entity_id, count(*) AS n_estimate,
                   (SELECT count(*) FROM ratings) AS n_total FROM ratings GROUP BY 2"""
        for kind in ("user", "movie")
    )
    expected = run_sql(
        f"FROM ({counts_sql}) WHERE n_estimate * 200 >= n_total", odd_dir
    )
    assert_same_rows(approx_frequent_keys(spark, odd_dir), expected)


def test_approx_quartile_rank_error_is_within_half_a_percent(spark):
    patients_pdf = run_sql("FROM patients", sample_dir("sf0.1")).to_pandas()
    rows = approx_patient_quartiles(spark, sample_dir("sf0.1")).collect()
    assert len(rows) == 18
    for row in rows:
        values = np.sort(
            patients_pdf[patients_pdf.diagnosis == row.diagnosis][row.variable].dropna()
        )
        assert (row.n, row.minimum, row.maximum) == (len(values), values[0], values[-1])
        for p, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert (
                values[math.floor((p - 0.005) * row.n)]
                <= estimate
                <= values[math.ceil((p + 0.005) * row.n)]
            )


def test_sketches_handle_empty_input(spark, empty_dir):
    assert as_tuples(approx_distinct_by_year(spark, empty_dir)) == [("all", 0, 0, 0, 0)]
    assert as_tuples(approx_frequent_keys(spark, empty_dir)) == []


def test_correlations_match_pandas(spark, odd_dir):
    expected = [
        (diagnosis, x, y, len(group_pdf), group_pdf[x].corr(group_pdf[y]))
        for diagnosis, group_pdf in brute_force.patient_sets(odd_dir)[0].groupby(
            "diagnosis"
        )
        for x, y in combinations(MEASUREMENTS, 2)
    ]
    assert_same_rows(patient_correlations(spark, odd_dir), expected)
