"""Clean the rating history, derive features and split it into train, test and validation sets."""

from __future__ import annotations

import warnings
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafit.functions.dates import epoch_year
from stratafit.functions.sql import double
from stratafit.functions.text import extract_title_year
from stratafit.operators.history import get_first_periods, with_tenure
from stratafit.operators.joins import estimate_key_frequencies, lookup_join
from stratafit.operators.quantiles import exact_quantiles
from stratafit.operators.sampling import (
    repair_holdout,
    split_by_quantiles,
    with_hash_prefix,
)
from stratafit.session import create_local_dataframe
from stratafit.sources.lines import MAX_RATING, MIN_RATING
from stratafit.sources.tables import fingerprint_tables, read_table
from stratafit.storage.scratch import materialize, materialized
from stratafit.storage.tables import OutputFolder

IS_ON_SCALE = f"rating BETWEEN {MIN_RATING} AND {MAX_RATING}"

# Hash salts for the validation (outer) and test (inner) splits.
OUTER_SALT = "outer"
INNER_SALT = "inner"

# Reasons for dropping a rating during cleaning; the first matching condition takes precedence.
DROP_REASONS = {
    "bad_rating": f"NOT coalesce({IS_ON_SCALE}, false)",
    "unlisted_movie": "is_listed IS NULL",
    "no_movie_year": "movie_year IS NULL",
    "bad_time": "rating_year IS NULL",
    "negative_age": "age_at_rating < 0",
}
FEATURES = (
    "user_id",
    "movie_id",
    "rating",
    "genres",
    "rating_year",
    "movie_year",
    "age_at_rating",
)
MODEL_KEYS = ("movie_id", "user_id", "age_at_rating", "genres", "rater_age")

_SET_COLUMNS = (
    "user_id",
    "movie_id",
    "rating",
    "genres",
    "rating_year",
    "age_at_rating",
)


@dataclass(frozen=True)
class RatingSets:
    """Prepared ratings, partitioned by `set_name` so that reading one set prunes the other partitions."""

    rows: DataFrame

    @property
    def train(self) -> DataFrame:
        """The rows used to fit models."""
        return self.rows.filter("set_name = 'train'")

    @property
    def test(self) -> DataFrame:
        """The rows used to tune and compare models."""
        return self.rows.filter("set_name = 'test'")

    @property
    def validation(self) -> DataFrame:
        """The rows reserved for evaluating the final model."""
        return self.rows.filter("set_name = 'validation'")


def read_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rating history, excluding null and out-of-range ratings."""
    return read_table(spark, data_dir, "ratings").filter(IS_ON_SCALE)


def with_features(
    ratings: DataFrame, movies: DataFrame, key_counts: DataFrame | None = None
) -> DataFrame:
    """Add genres, release year, rating year, movie age at rating time and the cleaning `outcome`."""
    # Parse titles once per movie and drop them before the join so they are never shuffled with the ratings.
    catalogue = movies.select(
        "movie_id",
        F.expr("coalesce(genres, '') AS genres"),
        extract_title_year("title").alias("movie_year"),
        F.expr("true AS is_listed"),
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in DROP_REASONS.items()
    )
    return (
        lookup_join(
            ratings.withColumn("rating_year", epoch_year("rated_at")),
            catalogue,
            "movie_id",
            counts=key_counts,
        )
        .selectExpr("*", "rating_year - movie_year AS age_at_rating")
        .selectExpr(
            "* EXCEPT (is_listed)", f"CASE {when_clauses} ELSE 'kept' END AS outcome"
        )
    )


def clean_ratings(
    ratings: DataFrame, movies: DataFrame, key_counts: DataFrame | None = None
) -> DataFrame:
    """Return in-range ratings made in or after the movie's release year, with feature columns added."""
    return with_features(ratings.filter(IS_ON_SCALE), movies, key_counts).filter(
        "age_at_rating >= 0"
    )


def split_off_validation(ratings: DataFrame) -> DataFrame:
    """Hold out 10% of valid ratings, except those whose user or movie would be missing from the development set."""
    split = split_by_quantiles(
        ratings.filter(IS_ON_SCALE), "rating", "row_id", OUTER_SALT
    )
    return repair_holdout(split.drop("stratum"), ["movie_id", "user_id"])


def split_off_test(cleaned: DataFrame) -> DataFrame:
    """Hold out 10% of the cleaned development rows, assign `set_name` and compute rater age within each set."""
    to_split = cleaned.selectExpr(
        "*", "if(is_validation, NULL, rating) AS development_rating"
    )
    split = split_by_quantiles(to_split, "development_rating", "row_id", INNER_SALT)
    set_name_sql = "CASE WHEN is_validation THEN 'validation' WHEN held_out THEN 'test' ELSE 'train' END"
    labelled = split.selectExpr("row_id", f"{set_name_sql} AS set_name", *_SET_COLUMNS)
    return with_tenure(
        labelled, ["set_name", "user_id"], "rating_year", "start", "rater_age"
    ).drop("start")


def prepare_sets(
    ratings: DataFrame, movies: DataFrame, output: OutputFolder
) -> RatingSets:
    """Hold out the validation set, clean the ratings, hold out the test set, then write all three sets."""
    if output.is_finished("rating_sets"):
        return RatingSets(output.read("rating_sets"))
    cleaned = clean_ratings(
        split_off_validation(ratings),
        movies,
        estimate_key_frequencies(ratings, ["movie_id"]),
    )
    projected = cleaned.selectExpr("row_id", "held_out AS is_validation", *_SET_COLUMNS)
    with materialized(with_hash_prefix(projected, "row_id", INNER_SALT)) as to_split:
        return RatingSets(
            output.stage(
                "rating_sets",
                lambda: split_off_test(to_split),
                partition_by=["set_name"],
            )
        )


def prepare_sets_by_time(
    ratings: DataFrame, movies: DataFrame, output: OutputFolder
) -> RatingSets:
    """Clean the ratings and write a chronological 80/10/10 train, test and validation split.

    Ratings with the same timestamp at a boundary all go to the earlier set. Rater age is measured from
    the user's first rating across all sets, which does not leak future data.
    """
    cleaned = clean_ratings(
        ratings, movies, estimate_key_frequencies(ratings, ["movie_id"])
    )
    with materialized(cleaned.select("row_id", "rated_at", *_SET_COLUMNS)) as to_split:
        train_end, test_end = map(
            double,
            exact_quantiles(to_split, ["rated_at"], (0.8, 0.9))["rated_at"].quantiles,
        )
        set_name_sql = f"if(rated_at <= {train_end}, 'train', if(rated_at <= {test_end}, 'test', 'validation'))"
        labelled = to_split.selectExpr(
            "row_id", f"{set_name_sql} AS set_name", *_SET_COLUMNS
        )
        ratings_with_tenure = with_tenure(
            labelled, ["user_id"], "rating_year", "start", "rater_age"
        ).drop("start")
        return RatingSets(
            output.write(
                "rating_sets_by_time", ratings_with_tenure, partition_by=["set_name"]
            )
        )


def held_out_with_true_tenure(sets: RatingSets) -> DataFrame:
    """Return the test and validation rows with start year and rater age corrected using the training set."""
    start_years = materialize(
        get_first_periods(sets.train, ["user_id"], "rating_year", "train_start").drop(
            "n"
        )
    )
    true_start = "least(train_start, rating_year - rater_age)"
    return lookup_join(
        sets.rows.filter("set_name <> 'train'"), start_years, "user_id"
    ).selectExpr(
        "* EXCEPT (train_start)",
        f"{true_start} AS true_start_year",
        f"rating_year - {true_start} AS true_rater_age",
    )


def read_sets(spark: SparkSession, data_dir: str) -> RatingSets:
    """Read the sets that `rating_sets` wrote to `data_dir`, or rebuild them from its ratings and movies.

    Stored sets are ignored with a warning if they were not built from the current source files.
    """
    folder = OutputFolder(spark, data_dir)
    sets_table = folder.table("rating_sets")
    lineage = folder.table("rating_sets_origin")
    if sets_table.exists():
        fingerprint = fingerprint_tables(spark, data_dir, "ratings", "movies")
        if fingerprint is None or (
            lineage.exists()
            and lineage.read().first() == (sets_table.last_batch_no, fingerprint)
        ):
            return RatingSets(sets_table.read())
        warnings.warn(
            f"The rating sets in {data_dir} are out of date; run rating_sets to renew them.",
            stacklevel=2,
        )
    return _rebuild_sets(spark, data_dir, OutputFolder(spark))


def ratings_with_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Left join movie titles and genres onto the full history, keeping ratings with no catalogue match."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies").selectExpr("*", "true AS is_listed")
    joined = lookup_join(ratings, movies).selectExpr(
        *ratings.columns, "title", "genres", "is_listed IS NOT NULL AS is_listed"
    )
    return OutputFolder(spark, output_dir).write("ratings_with_movies", joined)


def rating_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive the movie's age at each valid rating and drop rows where it is null or negative."""
    cleaned = clean_ratings(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )
    return OutputFolder(spark, output_dir).write(
        "rating_features", cleaned.select("row_id", *FEATURES)
    )


def rating_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings, distinct users and distinct movies for each cleaning outcome."""
    ratings, movies = (
        read_table(spark, data_dir, name) for name in ("ratings", "movies")
    )
    counts = (
        with_features(ratings, movies)
        .groupBy("outcome")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(DISTINCT user_id) AS n_users"),
            F.expr("count(DISTINCT movie_id) AS n_movies"),
        )
    )
    outcomes = create_local_dataframe(
        spark, [(name,) for name in (*DROP_REASONS, "kept")], "outcome string"
    )
    return outcomes.join(counts, "outcome", "left").fillna(0)


def rating_quantile_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out an exact, deterministic 10% of the ratings, stratified by rating quartile."""
    split = split_by_quantiles(
        read_valid_ratings(spark, data_dir), "rating", "row_id", OUTER_SALT
    )
    return split.select("row_id", "rating", "stratum", "held_out")


def rating_holdout_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move held-out ratings back to the development set if their user or movie would otherwise be missing from it."""
    return split_off_validation(read_table(spark, data_dir, "ratings")).selectExpr(
        "row_id",
        "user_id",
        "movie_id",
        "if(held_out, 'validation', 'development') AS set_name",
        "moved_back",
    )


def rating_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare and write the train, test and validation sets used by all rating models.

    If they are written to `data_dir`, the model jobs reuse them until the ratings or movies change.
    """
    # Fingerprint the source files first so that a file arriving during the build marks the sets as stale.
    fingerprint = (
        fingerprint_tables(spark, data_dir, "ratings", "movies") if output_dir else None
    )
    output = OutputFolder(spark, output_dir)
    sets = _rebuild_sets(spark, data_dir, output)
    if fingerprint:
        lineage = [(output.table("rating_sets").last_batch_no, fingerprint)]
        output.write(
            "rating_sets_origin",
            create_local_dataframe(spark, lineage, "sets_version bigint, files string"),
        )
    return sets.rows.select("row_id", "set_name", *_SET_COLUMNS, "rater_age")


def rater_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user's tenure at each rating, in calendar years since their first rating."""
    ratings = read_table(spark, data_dir, "ratings")
    rating_years = ratings.select(
        "row_id", "user_id", epoch_year("rated_at").alias("rating_year")
    )
    ratings_with_tenure = with_tenure(
        rating_years, ["user_id"], "rating_year", "start_year", "rater_age"
    )
    return ratings_with_tenure.select(*rating_years.columns, "start_year", "rater_age")


def rater_true_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the rater age of held-out ratings using start years from the training set."""
    held_out = held_out_with_true_tenure(read_sets(spark, data_dir))
    return held_out.select(
        "row_id",
        "set_name",
        "user_id",
        "rater_age",
        "true_start_year",
        "true_rater_age",
    )


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count held-out ratings whose movie, user, movie age, genres or rater age is absent from the training set."""
    when_clauses = " ".join(
        f"WHEN grouping({key}) = 0 THEN '{key}'" for key in MODEL_KEYS
    )
    counts = (
        read_sets(spark, data_dir)
        .rows.groupingSets([[key] for key in MODEL_KEYS], *MODEL_KEYS)
        .agg(
            F.expr(f"CASE {when_clauses} END AS key_name"),
            F.expr("NOT bool_or(set_name = 'train') AS is_unseen"),
            F.expr("count_if(set_name = 'test') AS test"),
            F.expr("count_if(set_name = 'validation') AS validation"),
        )
        .unpivot(["key_name", "is_unseen"], ["test", "validation"], "set_name", "n")
        .groupBy("set_name", "key_name")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(if(is_unseen, n, 0)) AS n_unseen_rows"),
            F.expr("count_if(is_unseen AND n > 0) AS n_unseen_values"),
        )
    )
    report_keys = create_local_dataframe(
        spark,
        product(["test", "validation"], MODEL_KEYS),
        "set_name string, key_name string",
    )
    return report_keys.join(counts, ["set_name", "key_name"], "left").fillna(0)


def _rebuild_sets(
    spark: SparkSession, data_dir: str, output: OutputFolder
) -> RatingSets:
    ratings, movies = (
        read_table(spark, data_dir, name) for name in ("ratings", "movies")
    )
    return prepare_sets(ratings, movies, output)
