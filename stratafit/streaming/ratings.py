"""Streaming jobs for raw rating lines and rating events.

Each job processes the files added to its input table since its last run with the same
output folder, and returns the updated result. Late-arriving events are processed like any others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafit.functions.dates import epoch_date, epoch_year
from stratafit.models.effects import EffectModel
from stratafit.operators.totals import add_up
from stratafit.plans.ratings.effects import PENALTY, fit_movie_user
from stratafit.plans.ratings.incremental import with_shrunk_effect
from stratafit.plans.ratings.preparation import (
    FEATURES,
    IS_ON_SCALE,
    read_valid_ratings,
    with_features,
)
from stratafit.sources.lines import validate_rating_lines, with_rejection_reason
from stratafit.sources.tables import read_table, stream_table
from stratafit.storage.scratch import cached
from stratafit.storage.tables import OutputFolder
from stratafit.streaming.runner import process_available_batches


def stream_rating_lines_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest incoming rating lines, quarantine invalid ones and track data quality metrics per file."""
    output = OutputFolder(spark, output_dir)
    ratings_table = output.table("ratings")
    quarantine_table = output.table("rejected_lines")
    quality_table = output.table(
        "file_quality", merge=lambda df: add_up(df, "file_name")
    )

    def ingest_batch(lines: DataFrame, batch_no: int) -> None:
        rejected_df = ratings_table.add_sifted(
            batch_no, validate_rating_lines(lines, lines.drop("raw_line").columns)
        )
        quarantine_table.add_batch(
            batch_no, with_rejection_reason(rejected_df.select(lines.columns))
        )
        valid_df = ratings_table.read_batch(batch_no)
        valid_counts_df = valid_df.selectExpr(
            "file_name", "1 AS n_good", "0 AS n_bad", "rating AS rating_sum"
        )
        quality_table.add_batch(
            batch_no,
            valid_counts_df.union(rejected_df.selectExpr("file_name", "0", "1", "0")),
        )

    process_available_batches(
        stream_table(spark, data_dir, "rating_lines"),
        output,
        "rating_lines",
        ingest_batch,
    )
    return quality_table.publish().selectExpr(
        "* EXCEPT (rating_sum)", "try_divide(rating_sum, n_good) AS mean_rating"
    )


def stream_rating_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate, enrich and validate incoming ratings, quarantining rejected events with a reason."""
    output = OutputFolder(spark, output_dir)
    features_table = output.table("event_features")
    quarantine_table = output.table("dropped_events")
    movies = read_table(spark, data_dir, "movies")

    def enrich_batch(events: DataFrame, batch_no: int) -> None:
        with cached(with_features(events, movies)) as enriched_df:
            features_table.add_batch(
                batch_no,
                enriched_df.filter("outcome = 'kept'").select("event_id", *FEATURES),
            )
            rejected_df = enriched_df.filter("outcome <> 'kept'")
            quarantine_table.add_batch(
                batch_no, rejected_df.selectExpr(*events.columns, "outcome AS reason")
            )

    process_available_batches(
        stream_table(spark, data_dir, "rating_feed"),
        output,
        "event_features",
        enrich_batch,
        "event_id",
    )
    return features_table.read()


def stream_movie_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = PENALTY,
) -> DataFrame:
    """Incrementally update the mean rating and regularized movie effects from the rating feed."""
    output = OutputFolder(spark, output_dir)
    stats_table = output.table(
        "feed_movie_statistics", merge=lambda df: add_up(df, "movie_id")
    )

    def update_movie_stats(events: DataFrame, batch_no: int) -> None:
        valid_df = events.filter(IS_ON_SCALE)
        stats_table.add_batch(
            batch_no, valid_df.selectExpr("movie_id", "1 AS n", "rating AS rating_sum")
        )

    process_available_batches(
        stream_table(spark, data_dir, "rating_feed"),
        output,
        "movie_effects",
        update_movie_stats,
        "event_id",
    )
    return with_shrunk_effect(stats_table.publish(), "n", penalty).selectExpr(
        "movie_id", "n", "rating_sum / n AS mean_rating", "mu", "effect"
    )


def stream_rater_start(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each user's first and last rating year, seeded from historical ratings."""
    output = OutputFolder(spark, output_dir)
    raters_table = output.table("raters", merge=_merge_raters)

    def upsert_rater_activity(events: DataFrame, batch_no: int) -> None:
        raters_table.add_batch(batch_no, _to_rater_activity(events, is_feed=True))

    raters_table.add_batch(
        0, _to_rater_activity(read_table(spark, data_dir, "ratings"), is_feed=False)
    )
    process_available_batches(
        stream_table(spark, data_dir, "rating_feed"),
        output,
        "raters",
        upsert_rater_activity,
        "event_id",
    )
    return raters_table.publish().selectExpr(
        "user_id",
        "start_year",
        "last_year",
        "last_year - start_year AS rater_age",
        "n_events",
        "is_new",
    )


def stream_daily_rmse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the movie and user model's RMSE and missing predictions on the feed, per rating date.

    The model is fitted and saved on the first run, so all dates are evaluated with the same model.
    """
    output = OutputFolder(spark, output_dir)
    daily_errors_table = output.table(
        "daily_errors", merge=lambda df: add_up(df, "rating_date")
    )
    model = EffectModel.load_or_fit(
        output.subfolder("monitored_model"),
        lambda: fit_movie_user(read_valid_ratings(spark, data_dir)),
    )
    error_expr = f"(rating - {model.prediction(['movie', 'user'])})"

    def evaluate_batch(events: DataFrame, batch_no: int) -> None:
        dated_df = events.filter(IS_ON_SCALE).withColumn(
            "rating_date", epoch_date("rated_at")
        )
        errors_df = model.attach(
            dated_df.filter("rating_date IS NOT NULL"), ["movie", "user"]
        ).selectExpr(
            "rating_date",
            "1 AS n_events",
            f"int({error_expr} IS NULL) AS n_missing",
            f"pow({error_expr}, 2) AS squared_error",
        )
        daily_errors_table.add_batch(batch_no, errors_df)

    process_available_batches(
        stream_table(spark, data_dir, "rating_feed"),
        output,
        "daily_errors",
        evaluate_batch,
        "event_id",
    )
    return daily_errors_table.publish().selectExpr(
        "* EXCEPT (squared_error)",
        "sqrt(try_divide(squared_error, n_events - n_missing)) AS rmse_scored",
    )


def _to_rater_activity(ratings: DataFrame, is_feed: bool) -> DataFrame:
    user_years_df = ratings.select(
        "user_id", epoch_year("rated_at").alias("year")
    ).filter("year IS NOT NULL")
    return user_years_df.selectExpr(
        "user_id",
        "year AS start_year",
        "year AS last_year",
        f"{int(is_feed)} AS n_events",
        f"{is_feed} AS is_new",
    )


def _merge_raters(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("user_id").agg(
        F.expr("min(start_year) AS start_year"),
        F.expr("max(last_year) AS last_year"),
        F.expr("sum(n_events) AS n_events"),
        F.expr("bool_and(is_new) AS is_new"),
    )
