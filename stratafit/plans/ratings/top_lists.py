"""Evaluate recommenders with top-10 ranking metrics instead of rating prediction error."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafit.operators.joins import lookup_join
from stratafit.operators.ranking import with_global_row_number
from stratafit.operators.unseen import get_top_k_unseen
from stratafit.plans.ratings.comparison import tune_movie_effects
from stratafit.plans.ratings.preparation import read_sets
from stratafit.session import run_concurrently
from stratafit.storage.scratch import materialize, materialized

TOP_K = 10
MIN_LIKED_RATING = 4

# Score column that each recommender uses to rank the movies in the training set.
MOVIE_SCORES = {"most_rated": "n", "movie": "b_movie", "movie_reg": "b_movie_reg"}

_USER_MOVIE_KEY = ["user_id", "movie_id"]


def recommendation_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate top-10 recommendations on the held-out movies that users liked, against a popularity baseline.

    Covers every user who liked a test movie that they had not rated in the training set.
    """
    splits = read_sets(spark, data_dir)
    movies = tune_movie_effects(splits).tables["movie_id"]
    seen = splits.train.select(_USER_MOVIE_KEY)
    liked = (
        splits.test.filter(f"rating >= {MIN_LIKED_RATING}")
        .select(_USER_MOVIE_KEY)
        .distinct()
    )
    liked = materialize(liked.join(seen.distinct(), _USER_MOVIE_KEY, "left_anti"))
    eval_users = materialize(
        liked.groupBy("user_id").agg(F.expr("count(*) AS n_liked"))
    )
    # A placeholder row with a null movie ensures that cold-start users also get recommendations.
    placeholders = eval_users.selectExpr("user_id", "bigint(NULL) AS movie_id")

    with materialized(
        lookup_join(seen, eval_users, how="left_semi").unionByName(placeholders)
    ) as history:

        def evaluate(model: str, score_col: str) -> DataFrame:
            ranking = materialize(
                with_global_row_number(
                    movies, [F.expr(f"-round({score_col}, 9)"), "movie_id"], "rank"
                )
            )
            recommendations = materialize(
                get_top_k_unseen(history, ranking, "user_id", "movie_id", TOP_K)
            )
            return _compute_ranking_metrics(
                recommendations, ranking, liked, eval_users
            ).select(F.lit(model).alias("model"), "*")

        return reduce(
            DataFrame.union,
            run_concurrently(
                spark, *(partial(evaluate, *args) for args in MOVIE_SCORES.items())
            ),
        )


def _compute_ranking_metrics(
    recommendations: DataFrame,
    ranking: DataFrame,
    liked: DataFrame,
    eval_users: DataFrame,
) -> DataFrame:
    """Return one row with the hit count, coverage, and precision, recall and NDCG averaged over users."""
    liked_with_rank = lookup_join(
        liked, ranking.select("movie_id", "rank"), how="inner"
    )
    # Force a sort-merge join: the near-identical lists compress so well that Spark could wrongly broadcast them.
    hits = liked_with_rank.join(recommendations.hint("merge"), ["user_id", "rank"])
    user_dcg = hits.groupBy("user_id").agg(
        F.expr("count(*) AS n_hits"), F.expr("sum(1 / log2(place + 1)) AS gain")
    )
    ideal_dcg = f"aggregate(sequence(1, least(n_liked, {TOP_K})), 0D, (sum, place) -> sum + 1 / log2(place + 1))"
    return (
        eval_users.join(user_dcg, "user_id", "left")
        .fillna(0)
        .select(
            F.expr("count(*) AS n_users"),
            F.expr("coalesce(sum(n_hits), 0) AS n_hits"),
            recommendations.agg(F.count_distinct("rank")).scalar().alias("n_movies"),
            F.expr(f"avg(n_hits / {TOP_K}) AS precision_at_{TOP_K}"),
            F.expr(f"avg(n_hits / n_liked) AS recall_at_{TOP_K}"),
            F.expr(f"avg(gain / {ideal_dcg}) AS ndcg_at_{TOP_K}"),
        )
    )
