"""Data profiling for the rating history: user activity, movie popularity and rating distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafit.functions.dates import epoch_year
from stratafit.operators.histograms import histogram, log_frequency_histogram
from stratafit.operators.history import with_prior_stats
from stratafit.operators.profiling import count_distinct_values
from stratafit.operators.ranking import rank_frequencies, get_top_k
from stratafit.operators.sketches import (
    distinct_sketches,
    estimate_distinct,
    frequent_values,
)
from stratafit.plans.ratings.preparation import read_valid_ratings
from stratafit.sources.tables import read_table
from stratafit.storage.scratch import materialize
from stratafit.storage.tables import OutputFolder

N_MOST_RATED = 100
FREQUENT_SHARE = 0.005


def count_entities(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row with the rating count and distinct counts of users, movies and genre combinations."""
    # Deduplicate movie IDs first to avoid joining the catalogue to every rating.
    rated_movies = (
        ratings.select("movie_id").distinct().join(movies, "movie_id", "left")
    )
    n_genres = count_distinct_values(rated_movies, {"n_genres": "genres"}).select(
        "n_genres"
    )
    counts = count_distinct_values(
        ratings, {"n_users": "user_id", "n_movies": "movie_id"}
    )
    return counts.withColumn("n_genres", n_genres.scalar())


def activity_histogram(ratings: DataFrame, kind: str) -> DataFrame:
    """Return a log-scale histogram of rating counts per `movie` or per `user`."""
    bins = log_frequency_histogram(ratings, f"{kind}_id")
    return bins.withColumnsRenamed({"n_keys": f"n_{kind}s", "n_rows": "n_ratings"})


def rating_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of users, movies and genre combinations in the rating history."""
    return count_entities(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of ratings with automatically chosen, rounded bin edges."""
    return histogram(read_valid_ratings(spark, data_dir), "rating")


def ratings_per_movie_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of ratings per movie, showing the skew that motivates regularizing movie effects."""
    return activity_histogram(read_valid_ratings(spark, data_dir), "movie")


def ratings_per_user_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of ratings per user, showing the long tail of highly active users."""
    return activity_histogram(read_valid_ratings(spark, data_dir), "user")


def most_rated_movies(
    spark: SparkSession, data_dir: str, n_movies: int = N_MOST_RATED
) -> DataFrame:
    """Return the top movies by rating count, with their titles, distinct user counts and mean ratings."""
    ratings = read_valid_ratings(spark, data_dir)
    movie_stats = ratings.groupBy("movie_id").agg(
        F.expr("count(*) AS n_ratings"), F.expr("avg(rating) AS mean_rating")
    )
    top_movies = materialize(
        get_top_k(movie_stats, [F.desc("n_ratings"), "movie_id"], n_movies)
    )
    # Distinct user counts are expensive, so compute them only for the top movies.
    top_ids = F.broadcast(top_movies.select("movie_id"))
    user_counts = (
        ratings.join(top_ids, "movie_id")
        .groupBy("movie_id")
        .agg(F.expr("count(DISTINCT user_id) AS n_users"))
    )
    titles = read_table(spark, data_dir, "movies").join(top_ids, "movie_id")
    return (
        top_movies.join(user_counts, "movie_id")
        .join(titles, "movie_id", "left")
        .select("place", "movie_id", "title", "n_ratings", "n_users", "mean_rating")
    )


def genre_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all genre combinations by rating count and include their mean rating."""
    movie_stats = (
        read_valid_ratings(spark, data_dir)
        .groupBy("movie_id")
        .agg(F.expr("count(*) AS n"), F.expr("sum(rating) AS total"))
    )
    genre_stats = (
        movie_stats.join(read_table(spark, data_dir, "movies"), "movie_id")
        .groupBy(F.expr("coalesce(genres, '') AS genres"))
        .agg(
            F.expr("sum(n) AS n_ratings"),
            F.expr("count(*) AS n_movies"),
            F.expr("sum(total) / sum(n) AS mean_rating"),
        )
    )
    return rank_frequencies(genre_stats, "genres", "n_ratings")


def rating_crowd_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time movie features for each rating: prior rating count, prior mean and rater order."""
    timestamped_ratings = (
        read_valid_ratings(spark, data_dir)
        .filter("rated_at IS NOT NULL")
        .drop("user_id")
    )
    return with_prior_stats(
        timestamped_ratings, "movie_id", "rated_at", "row_id", "rating"
    ).selectExpr(
        "row_id", "movie_id", "n_before", "mean_before", "position AS rater_order"
    )


def approx_distinct_by_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct users, movies and user-movie pairs per year and overall, from stored yearly sketches.

    `estimate_distinct` can merge the stored sketches over any other range of years.
    """
    columns_by_metric = {
        "n_users": ["user_id"],
        "n_movies": ["movie_id"],
        "n_pairs": ["user_id", "movie_id"],
    }
    ratings = read_table(spark, data_dir, "ratings").withColumn(
        "year", epoch_year("rated_at")
    )
    sketches = OutputFolder(spark, output_dir).write(
        "yearly_sketches",
        distinct_sketches(
            ratings.filter("year IS NOT NULL"), ["year"], columns_by_metric
        ),
    )
    yearly = estimate_distinct(sketches, list(columns_by_metric), by=["year"])
    overall = estimate_distinct(sketches, list(columns_by_metric))
    return yearly.selectExpr("string(year) AS year_label", "* EXCEPT (year)").union(
        overall.selectExpr("'all'", "*")
    )


def approx_frequent_keys(
    spark: SparkSession, data_dir: str, share: float = FREQUENT_SHARE
) -> DataFrame:
    """Estimate the most frequent users and movies (heavy hitters) without counting every key."""
    keys = read_table(spark, data_dir, "ratings").select("user_id", "movie_id")
    return frequent_values(keys, keys.columns, share).selectExpr(
        "replace(variable, '_id') AS kind",
        "measured AS entity_id",
        "n AS n_estimate",
        "n_total",
    )
