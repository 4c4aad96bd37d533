"""Test streaming jobs and incremental merges with out-of-order input, duplicates and mid-batch failures."""

from __future__ import annotations

from contextlib import nullcontext

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stratafit.plans.ratings import incremental_sql
from stratafit.plans.ratings.incremental import (
    CurrentRatings,
    MovieStatistics,
    movie_statistics_merge,
    ratings_upsert_feed,
)
from stratafit.sources.tables import read_table
from stratafit.plans.ratings.lines_sql import RATING_LINES_INGEST, RATING_LINES_REJECTS
from stratafit.storage.tables import OutputFolder
from stratafit.streaming import patients, patients_sql, ratings, ratings_sql
from tests import brute_force
from tests.support import (
    assert_same_rows,
    append_data_file,
    run_sql,
    stop_at,
    written_plans,
)


def split_into_overlapping_batches(odd_dir, table_name, n_repeats):
    """Shuffle a table and split it into two batches, duplicating `n_repeats` rows of the first in the second."""
    table = pq.read_table(odd_dir / f"{table_name}.parquet")
    table = table.take(np.random.default_rng(0).permutation(len(table)))
    return table[: len(table) // 2], pa.concat_tables(
        [table[len(table) // 2 :], table[:n_repeats]]
    )


def run_with_restart(spark, odd_dir, work_dir, job, source, last_table):
    for name in ("ratings", "movies", "patients"):
        append_data_file(work_dir, name, pq.read_table(odd_dir / f"{name}.parquet"))
    first, second = split_into_overlapping_batches(
        odd_dir, source, n_repeats=0 if source == "rating_lines" else 25
    )
    append_data_file(work_dir, source, first)
    job(spark, work_dir, work_dir / "output")
    append_data_file(work_dir, source, second)
    with stop_at(last_table):
        job(spark, work_dir, work_dir / "output")
    return job(spark, work_dir, work_dir / "output")


@pytest.mark.parametrize(
    ("job", "source", "last_table"),
    [
        (ratings.stream_rating_lines_ingest, "rating_lines", "file_quality"),
        (ratings.stream_rating_features, "rating_feed", "dropped_events"),
        (ratings.stream_movie_effects, "rating_feed", "feed_movie_statistics"),
        (ratings.stream_rater_start, "rating_feed", "raters"),
        (ratings.stream_daily_rmse, "rating_feed", "daily_errors"),
        (patients.stream_monthly_agreement, "patient_readings", "monthly_confusions"),
    ],
)
def test_restarted_stream_matches_batch_result(
    spark, odd_dir, tmp_path, job, source, last_table
):
    statement = getattr(
        patients_sql if source == "patient_readings" else ratings_sql,
        job.__name__.upper(),
    )
    assert_same_rows(
        run_with_restart(spark, odd_dir, tmp_path, job, source, last_table),
        run_sql(statement, odd_dir),
    )


def test_lines_are_loaded_or_rejected_exactly_once_after_restart(
    spark, odd_dir, tmp_path
):
    run_with_restart(
        spark,
        odd_dir,
        tmp_path,
        ratings.stream_rating_lines_ingest,
        "rating_lines",
        "rejected_lines",
    )
    output = OutputFolder(spark, tmp_path / "output")
    expected_valid = run_sql(RATING_LINES_INGEST, odd_dir)
    assert_same_rows(
        output.read("ratings").select(expected_valid.column_names), expected_valid
    )
    assert_same_rows(
        output.read("rejected_lines"), run_sql(RATING_LINES_REJECTS, odd_dir)
    )


def test_micro_batch_is_scanned_and_parsed_once(spark, odd_dir):
    with written_plans() as plans:
        ratings.stream_rating_lines_ingest(spark, odd_dir)
    assert [plan.count("RLIKE") for plan in plans if "ExistingRDD" in plan] == [1]


def test_deduplicates_after_written_but_uncommitted_batch(spark, odd_dir, tmp_path):
    first, second = split_into_overlapping_batches(odd_dir, "rating_feed", n_repeats=25)
    append_data_file(tmp_path, "rating_feed", first)
    with stop_at("feed_movie_statistics", after_writing=True):
        ratings.stream_movie_effects(spark, tmp_path, tmp_path / "output")
    append_data_file(tmp_path, "rating_feed", second)
    resumed_df = ratings.stream_movie_effects(spark, tmp_path, tmp_path / "output")
    assert_same_rows(resumed_df, run_sql(ratings_sql.STREAM_MOVIE_EFFECTS, odd_dir))


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "rating_feed.parquet").mkdir()
    assert ratings.stream_movie_effects(spark, tmp_path).collect() == []


def test_intake_patients_are_diagnosed_exactly_once(spark, odd_dir, tmp_path):
    job = patients.stream_diagnose_intake
    diagnoses_df = run_with_restart(
        spark, odd_dir, tmp_path, job, "patient_intake", "intake_diagnoses"
    )
    results = diagnoses_df.toArrow().sort_by("intake_id").to_pandas()
    intake = run_sql(
        "SELECT DISTINCT * FROM patient_intake ORDER BY intake_id", odd_dir
    ).to_pandas()
    assert list(results.intake_id) == list(intake.intake_id)
    assert list(results.status) == brute_force.intake_statuses(intake)

    (train, _), is_scored = (
        brute_force.patient_sets(odd_dir),
        results.status == "scored",
    )
    expected = brute_force.softmax_probabilities(
        brute_force.points(train),
        brute_force.classes(train),
        brute_force.points(intake[is_scored]),
    )
    assert results[is_scored].filter(like="p_").to_numpy() == pytest.approx(
        expected, abs=1e-3
    )
    assert (
        results[~is_scored].drop(columns=["intake_id", "status"]).isna().all(axis=None)
    )


@pytest.mark.parametrize(
    ("kind", "result", "last_table", "statement"),
    [
        (
            CurrentRatings,
            CurrentRatings.read,
            "current_ratings",
            incremental_sql.RATINGS_UPSERT_FEED,
        ),
        (
            MovieStatistics,
            MovieStatistics.effects,
            "counted_events",
            incremental_sql.MOVIE_STATISTICS_MERGE,
        ),
    ],
    ids=["current_ratings", "movie_statistics"],
)
def test_interrupted_and_replayed_batches_apply_once(
    spark, odd_dir, tmp_path, kind, result, last_table, statement
):
    store = kind(OutputFolder(spark, tmp_path))
    first, second = map(
        spark.createDataFrame,
        split_into_overlapping_batches(odd_dir, "rating_feed", n_repeats=25),
    )
    store.load_history(read_table(spark, odd_dir, "ratings"))
    store.apply(1, first)
    with stop_at(last_table):
        store.apply(2, second)
    for batch_id, events_df in ((1, first), (2, second), (2, second), (3, first)):
        store.apply(batch_id, events_df)
    assert_same_rows(result(store), run_sql(statement, odd_dir))


@pytest.mark.parametrize(
    ("job", "last_table"),
    [
        (ratings_upsert_feed, "current_ratings"),
        (movie_statistics_merge, "counted_events"),
    ],
)
@pytest.mark.parametrize("arrival", ["shuffled", "all at once"])
@pytest.mark.parametrize("stops", [True, False])
def test_rerun_ingests_all_new_files_even_after_failure(
    spark, odd_dir, tmp_path, job, last_table, arrival, stops
):
    feed = pa.concat_tables(
        split_into_overlapping_batches(odd_dir, "rating_feed", n_repeats=0)
    )
    if arrival == "all at once":
        feed = feed.drop_columns("arrived_at").append_column(
            "arrived_at", pa.repeat(feed["arrived_at"][0], len(feed))
        )
    append_data_file(tmp_path, "ratings", pq.read_table(odd_dir / "ratings.parquet"))
    append_data_file(tmp_path, "rating_feed", feed[:100])
    job(spark, tmp_path, tmp_path / "output", n_batches=1)
    append_data_file(tmp_path, "rating_feed", feed[100:200])
    with stop_at(last_table) if stops else nullcontext():
        job(spark, tmp_path, tmp_path / "output", n_batches=3)
    append_data_file(tmp_path, "rating_feed", feed[150:])
    merged_df = job(spark, tmp_path, tmp_path / "output", n_batches=2)
    assert_same_rows(
        merged_df, run_sql(getattr(incremental_sql, job.__name__.upper()), odd_dir)
    )
    if job is ratings_upsert_feed:
        assert_same_rows(
            spark.read.parquet(str(tmp_path / "output/current_ratings")).drop(
                "version"
            ),
            merged_df,
        )
