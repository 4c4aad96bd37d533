"""Movie and user effects fitted on the full rating history, with derived predictions and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafit.functions.sql import double
from stratafit.functions.text import split_distinct
from stratafit.models.backfitting import fit_jointly
from stratafit.models.effects import EffectModel, Term
from stratafit.operators.joins import lookup_join, with_salt
from stratafit.operators.ranking import with_global_row_number
from stratafit.operators.totals import add_up
from stratafit.operators.unseen import get_top_k_unseen
from stratafit.plans.ratings.feed import read_events
from stratafit.plans.ratings.preparation import read_valid_ratings
from stratafit.session import create_local_dataframe, get_shuffle_parallelism
from stratafit.sources.tables import read_table
from stratafit.storage.scratch import materialize
from stratafit.storage.tables import OutputFolder

PENALTY = 4.0
N_RECOMMENDATIONS = 10
# Target ratings per task when aggregating by user and genre, to bound each task's aggregation state.
RATINGS_PER_TASK = 2**20

MOVIE = Term("movie", "movie_id")
USER = Term("user", "user_id", after=("movie",))


def fit_movie_user(ratings: DataFrame) -> EffectModel:
    """Fit unregularized movie effects, then fit user effects on the residuals."""
    return EffectModel.fit(ratings, "rating", MOVIE).extend(ratings, USER)


def movie_effects(
    spark: SparkSession, data_dir: str, penalty: float = PENALTY
) -> DataFrame:
    """Fit each movie's offset from the mean rating, with and without shrinkage toward zero."""
    model = EffectModel.fit(read_valid_ratings(spark, data_dir), "rating", MOVIE)
    movies = model.with_shrunk("movie", "shrunk", penalty).tables["movie_id"]
    return movies.selectExpr(
        "movie_id",
        "n",
        "total AS rating_sum",
        f"{double(model.mu)} AS mu",
        "b_movie AS effect",
        "b_shrunk AS shrunk_effect",
    )


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each user's rating bias, controlling for movie effects."""
    users = fit_movie_user(read_valid_ratings(spark, data_dir)).tables["user_id"]
    return users.selectExpr(
        "user_id", "n", "total / n AS mean_rating", "b_user AS effect"
    )


def feed_predictions_movie_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict feed ratings, imputing the batch's mean effect for unseen movies. Unseen users are not imputed."""
    model = fit_movie_user(read_valid_ratings(spark, data_dir))
    events = read_events(spark, data_dir)
    return model.attach(events, ["movie", "user"], impute=["movie"]).selectExpr(
        *("event_id", "b_movie", "b_user"),
        "movie_id_unseen AS movie_unseen",
        f"{model.prediction(['movie', 'user'])} AS prediction",
    )


def recommend_unseen_movies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_movies: int = N_RECOMMENDATIONS,
    penalty: float = PENALTY,
) -> DataFrame:
    """Recommend each user's top `n_movies` unrated movies by predicted rating.

    A user's effect is a constant offset on their predictions, so all users share one global movie ranking.
    """
    ratings = read_valid_ratings(spark, data_dir)
    model = fit_movie_user(ratings).with_shrunk("movie", "shrunk", penalty)
    movies = model.tables["movie_id"].select("movie_id", "b_shrunk")
    ranking = materialize(
        with_global_row_number(
            movies, [F.expr("-round(b_shrunk, 9)"), "movie_id"], "rank"
        )
    )
    top_unseen = get_top_k_unseen(ratings, ranking, "user_id", "movie_id", n_movies)
    # The top ranks are recommended to nearly every user, so they are the hot keys of the join.
    top_ranks = spark.range(1, 4 * n_movies).selectExpr("id AS rank", "1 AS n")
    recommendations = (
        lookup_join(top_unseen, ranking, "rank", "inner", counts=top_ranks)
        .join(model.tables["user_id"], "user_id")
        .selectExpr(
            "user_id",
            "place",
            "movie_id",
            f"{model.prediction(['shrunk', 'user'])} AS prediction",
        )
    )
    return OutputFolder(spark, output_dir).write("recommendations", recommendations)


def user_genre_effects(
    spark: SparkSession, data_dir: str, penalty: float = PENALTY
) -> DataFrame:
    """Fit a regularized effect per user and individual genre, controlling for user and movie effects."""
    ratings = read_valid_ratings(spark, data_dir)
    model = fit_movie_user(ratings)
    genres = read_table(spark, data_dir, "movies").select("movie_id", "genres")
    movies = materialize(
        model.tables["movie_id"].join(genres, "movie_id").drop("total")
    )
    users = model.tables["user_id"]
    [n_partitions] = users.selectExpr(
        f"greatest(ceil(sum(n) / {RATINGS_PER_TASK}), {get_shuffle_parallelism(spark)})"
    ).first()
    enriched_ratings = lookup_join(
        ratings, movies.drop("n"), "movie_id", "inner", counts=model.tables["movie_id"]
    )
    # The user effect is constant per user, so subtract it after aggregation instead of from each rating.
    residuals = enriched_ratings.selectExpr(
        "user_id", "genres", f"rating - {model.prediction(['movie'])} AS d"
    )
    partial_sums = (
        with_salt(residuals, "user_id", "salt", users)
        .repartition(n_partitions, "user_id", "salt")
        .select(
            "user_id",
            "salt",
            F.explode(split_distinct("genres", "|")).alias("genre"),
            "d",
        )
        .groupBy("user_id", "salt", "genre")
        .agg(F.expr("count(*) AS n"), F.expr("sum(d) AS d"))
    )
    sums = add_up(
        partial_sums.drop("salt").repartition(n_partitions, "user_id"),
        "user_id",
        "genre",
    )
    return sums.join(users.select("user_id", "b_user"), "user_id").selectExpr(
        "user_id", "genre", "n", f"(d - n * b_user) / (n + {double(penalty)}) AS effect"
    )


def converged_movie_user_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = PENALTY,
) -> DataFrame:
    """Fit movie and user effects jointly; sequential fitting only approximates this solution."""
    fit = fit_jointly(
        read_valid_ratings(spark, data_dir), "rating", ("movie_id", "user_id"), penalty
    )
    report = create_local_dataframe(
        spark, [(fit.n_rounds, fit.last_change)], "n_rounds int, last_change double"
    )
    OutputFolder(spark, output_dir).write("convergence", report)
    movies, users = (
        fit.tables[f"{kind}_id"].selectExpr(
            f"'{kind}' AS kind", f"{kind}_id AS entity_id", "n", "effect"
        )
        for kind in ("movie", "user")
    )
    return movies.union(users)
