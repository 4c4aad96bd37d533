"""Evaluation of anchoring, rating order and popularity as additional effects of a movie's prior ratings."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafit.operators.history import with_prior_stats
from stratafit.plans.ratings.comparison import FINAL_TERMS, fit_rating_model, predict
from stratafit.plans.ratings.preparation import read_sets
from stratafit.session import create_local_dataframe
from stratafit.sources.tables import read_table
from stratafit.storage.scratch import materialized

# Binning expression per predictor, based on the movie's training ratings strictly before the row: their
# mean in half stars, their share of all its other training ratings in tenths, and their count in powers of two.
CROWD_BINS = {
    "anchor": "coalesce(floor(2 * round(mean_before, 9)), 0)",
    "order": "(10 * n_before) div (coalesce(n, 0) - int(is_train) + 1)",
    "popularity": "if(n_before = 0, 0, shiftleft(1L, length(bin(n_before)) - 1))",
}
CROWD_MODELS = {
    "baseline": (),
    **{name: (name,) for name in CROWD_BINS},
    "all": tuple(CROWD_BINS),
}
MIN_GAIN = 1e-9


def compare_crowd_effects(
    ratings: DataFrame, movie_stats: DataFrame | None = None
) -> DataFrame:
    """Compare test RMSE with and without each predictor, fitting all of them to the training residuals.

    `ratings` has `row_id`, `movie_id`, `rated_at`, `rating`, `is_train` and a model's `residual`. One
    pass aggregates the residuals by the three bins into at most a few thousand groups, from which all
    five models are computed. `movie_stats` has each movie's training row count `n` and an `effect`
    still to be subtracted from the training residuals. Subtracting it here avoids an extra join.
    """
    if movie_stats is None:
        movie_stats = (
            ratings.where("is_train")
            .groupBy("movie_id")
            .agg(F.expr("count(*) AS n"), F.expr("0D AS effect"))
        )
    masked = ratings.selectExpr("*", "if(is_train, rating, NULL) AS known_rating")
    enriched = with_prior_stats(
        masked, "movie_id", "rated_at", "row_id", "known_rating", movie_stats
    )
    enriched = enriched.withColumn(
        "residual", F.expr("residual - if(is_train, effect, 0)")
    )
    bins = (F.expr(bin_expr).alias(name) for name, bin_expr in CROWD_BINS.items())
    moments = (
        F.expr("count(*) AS n"),
        F.expr("avg(residual) AS rest"),
        F.expr("var_pop(residual) AS variance"),
    )
    bin_stats = (
        enriched.where("residual IS NOT NULL")
        .groupBy("is_train", *bins)
        .agg(*moments)
        .toArrow()
        .to_pandas()
    )

    n_scored = int(bin_stats.n[~bin_stats.is_train].sum())
    rmse_by_model = {
        model: _compute_test_rmse(bin_stats, predictors) if n_scored else None
        for model, predictors in CROWD_MODELS.items()
    }
    results = [
        (
            model,
            n_scored,
            rmse,
            rmse is not None and rmse < rmse_by_model["baseline"] - MIN_GAIN,
        )
        for model, rmse in rmse_by_model.items()
    ]
    return create_local_dataframe(
        ratings.sparkSession,
        results,
        "model string, n_scored bigint, rmse double, lowers_error boolean",
    )


def crowd_effects_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether anchoring, rating order and popularity lower the final rating model's test RMSE."""
    sets = read_sets(spark, data_dir)
    model = fit_rating_model(sets)
    other_terms = [name for name in FINAL_TERMS if name != "movie_reg"]
    columns = ("row_id", "movie_id", "rating", "set_name = 'train' AS is_train")
    train = model.attach(sets.train, other_terms).selectExpr(
        *columns, f"rating - {model.prediction(other_terms)} AS residual"
    )
    test = predict(model, sets.test, "p_full").selectExpr(
        *columns, "rating - p_full AS residual"
    )
    movie_stats = model.tables["movie_id"].selectExpr(
        "movie_id", "n", "b_movie_reg AS effect"
    )
    timestamps = read_table(spark, data_dir, "ratings").select("row_id", "rated_at")
    with materialized(train.union(test).join(timestamps, "row_id")) as ratings:
        return compare_crowd_effects(ratings, movie_stats)


def _compute_test_rmse(bin_stats: pd.DataFrame, predictors: Sequence[str]) -> float:
    mean_residual, n_train, n_test = (
        bin_stats.rest,
        bin_stats.n * bin_stats.is_train,
        bin_stats.n * ~bin_stats.is_train,
    )
    for name in predictors:
        totals, counts = (
            values.groupby(bin_stats[name]).transform("sum")
            for values in (n_train * mean_residual, n_train)
        )
        mean_residual = mean_residual - totals / counts.clip(lower=1)
    return math.sqrt(
        (n_test * (bin_stats.variance + mean_residual**2)).sum() / n_test.sum()
    )
