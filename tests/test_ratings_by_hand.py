"""Test the rating jobs against a hand-computed case and row-by-row pandas reference implementations."""

from __future__ import annotations

import math
import time
from functools import partial

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from stratafit.cli import find_jobs
from stratafit.plans.ratings.crowd import compare_crowd_effects
from stratafit.plans.ratings.preparation import rating_sets, read_sets
from stratafit.session import run_concurrently
from stratafit.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import assert_same_rows, append_data_file

JOBS = find_jobs()
GRID = np.arange(41) / 4
FULL_MODEL_KEYS = {
    "movie_reg": "movie_id",
    "user": "user_id",
    "age": "age_at_rating",
    "genre_after_age": "genres",
}
FULL_MODEL_KEYS |= {"tenure": "rater_age"}


def read_pandas(path) -> pd.DataFrame:
    return pq.read_table(path).to_pandas()


def pandas_to_tuples(rows: pd.DataFrame) -> list[tuple]:
    return list(rows.astype(object).where(rows.notna(), None).itertuples(index=False))


def rmse(errors: pd.Series) -> float:
    return math.sqrt((errors**2).mean())


def shrunk(residuals: pd.Series, keys: pd.Series, penalty: float = 0) -> pd.Series:
    return residuals.groupby(keys).sum() / (keys.value_counts() + penalty)


class ReferenceStudy:
    """Train, test and validation splits in pandas, with all effects fitted sequentially on the training split."""

    def __init__(self, rows: pd.DataFrame):
        self.sets = {
            name: rows[rows.set_name == name]
            for name in ("train", "test", "validation")
        }
        train, test = self.train, self.test = self.sets["train"], self.sets["test"]
        self.mu = train.rating.mean()
        residuals = train.rating - self.mu
        candidates = [shrunk(residuals, train.movie_id, penalty) for penalty in GRID]
        errors = [
            rmse(test.rating - self.mu - self.imputed(test, effect))
            for effect in candidates
        ]
        self.effects = {
            "movie": candidates[0],
            "movie_reg": candidates[np.argmin(errors)],
        }
        self.effects["user"] = shrunk(
            residuals - train.movie_id.map(candidates[0]), train.user_id
        )
        for name, key in FULL_MODEL_KEYS.items():
            residuals = residuals - train[key].map(
                self.effects.setdefault(name, shrunk(residuals, train[key]))
            )

    @staticmethod
    def imputed(rows: pd.DataFrame, movie_effects: pd.Series) -> pd.Series:
        return rows.movie_id.map(movie_effects).pipe(
            lambda effects: effects.fillna(effects.mean())
        )

    def p_full(self, rows: pd.DataFrame) -> pd.Series:
        other_effects = sum(
            rows[key].map(self.effects[name])
            for name, key in list(FULL_MODEL_KEYS.items())[1:]
        )
        return self.mu + self.imputed(rows, self.effects["movie_reg"]) + other_effects

    def true_start(self, rows: pd.DataFrame) -> pd.Series:
        return rows.user_id.map(
            pd.concat([self.train, rows]).groupby("user_id").rating_year.min()
        )


@pytest.fixture(scope="module")
def folder(spark, odd_dir, tmp_path_factory):
    """Return a directory containing the edge-case tables and their train, test and validation splits."""
    folder = tmp_path_factory.mktemp("prepared")
    for name in SCHEMAS:
        append_data_file(folder, name, pq.read_table(odd_dir / f"{name}.parquet"))
    rating_sets(spark, folder, folder)
    return folder


@pytest.fixture(scope="module")
def study(folder) -> ReferenceStudy:
    return ReferenceStudy(read_pandas(folder / "rating_sets"))


def test_model_jobs_read_persisted_splits(spark, folder):
    assert all(
        "/rating_sets/" in path and str(folder) in path
        for path in read_sets(spark, folder).rows.inputFiles()
    )


def test_user_genre_effects_match_pandas(spark, folder):
    df = (
        read_pandas(folder / "ratings.parquet")
        .query("0.5 <= rating <= 5")
        .eval("rest = rating - rating.mean()")
    )
    for key in ("movie_id", "user_id"):
        df["rest"] -= df.groupby(key).rest.transform("mean")
    df = df.merge(read_pandas(folder / "movies.parquet").dropna(subset="genres"))
    exploded = df.assign(
        genre=df.genres.map(lambda names: set(names.split("|")) - {""})
    ).explode("genre")
    sums = exploded.groupby(["user_id", "genre"]).rest.agg(["count", "sum"])
    expected = [(*key, n, total / (n + 4)) for key, n, total in sums.itertuples()]
    assert_same_rows(JOBS["user_genre_effects"](spark, folder), expected)


def test_raw_lines_join_returns_every_matching_movie_entry(spark, folder, tmp_path):
    entries: dict[int, list] = {}
    for line in read_pandas(folder / "movie_lines.parquet").raw_line.dropna():
        key, title, genres = [*line.removesuffix("\r").split("::", 2), "", ""][:3]
        if brute_force.ID_PATTERN.fullmatch(key.strip(" ")):
            entries.setdefault(int(key), []).append((title, genres))
    ratings = filter(
        None,
        map(
            brute_force.rating_of,
            read_pandas(folder / "rating_lines.parquet").raw_line.dropna(),
        ),
    )
    expected = [
        (*rating, *entry)
        for rating in ratings
        for entry in entries.get(rating[1], [(None, None)])
    ]
    assert_same_rows(JOBS["raw_lines_join"](spark, folder, tmp_path), expected)
    assert set(read_pandas(tmp_path / "repeated_movies").movie_id) == {
        key for key in entries if len(entries[key]) > 1
    }


def test_top_ten_ranking_metrics_match_reference(spark, folder, study):
    seen = study.train.groupby("user_id").movie_id.agg(set)
    relevant = study.test.query("rating >= 4").groupby("user_id").movie_id.agg(set)
    relevant = {
        user: unseen
        for user, movies in relevant.items()
        if (unseen := movies - seen.get(user, set()))
    }
    gains = 1 / np.log2(np.arange(2, 12))
    expected = []
    for model in ("most_rated", "movie", "movie_reg"):
        scores = study.effects.get(model, study.train.movie_id.value_counts())
        ranking = sorted(
            scores.index, key=lambda movie: (-round(scores[movie], 9), movie)
        )
        top_k = {
            user: [movie for movie in ranking if movie not in seen.get(user, ())][:10]
            for user in relevant
        }
        hits = np.array(
            [[movie in relevant[user] for movie in top_k[user]] for user in relevant]
        )
        sizes = np.array(list(map(len, relevant.values())))
        metrics = (
            hits.mean(axis=1),
            hits.sum(axis=1) / sizes,
            hits @ gains / gains.cumsum()[np.minimum(sizes, 10) - 1],
        )
        means = np.mean(metrics, axis=1).tolist()
        expected.append(
            (
                model,
                len(relevant),
                int(hits.sum()),
                len(set().union(*top_k.values())),
                *means,
            )
        )
    assert_same_rows(JOBS["recommendation_ranking_quality"](spark, folder), expected)


def test_crowd_effects_match_reference(spark, folder, study):
    timestamps = read_pandas(folder / "ratings.parquet")[["row_id", "rated_at"]]
    train, test, _ = (
        df.assign(rest=df.rating - study.p_full(df)).merge(timestamps)
        for df in study.sets.values()
    )
    by_movie = {
        movie: df[["row_id", "rated_at", "rating"]].to_numpy()
        for movie, df in train.groupby("movie_id")
    }

    def compute_bins(row) -> tuple:
        others = [
            record
            for record in by_movie.get(row.movie_id, [])
            if record[0] != row.row_id
        ]
        earlier = [rating for _, rated_at, rating in others if rated_at < row.rated_at]
        anchor = math.floor(2 * round(np.mean(earlier), 9)) if earlier else 0
        return (
            anchor,
            10 * len(earlier) // (len(others) + 1),
            2 ** len(earlier).bit_length() // 2,
        )

    features = ["anchor", "order", "popularity"]
    errors = {}
    for df in (train, test):
        df[features] = list(map(compute_bins, df.itertuples()))
    for model, predictors in {
        "baseline": [],
        **{name: [name] for name in features},
        "all": features,
    }.items():
        train_resid, test_resid = train.rest, test.rest
        for name in predictors:
            effect = train_resid.groupby(train[name]).mean()
            train_resid = train_resid - train[name].map(effect)
            test_resid = test_resid - test[name].map(effect).fillna(0)
        errors[model] = rmse(test_resid)
    n_scored = int(test.rest.count())
    expected = [
        (model, n_scored, error, error < errors["baseline"] - 1e-9)
        for model, error in errors.items()
    ]
    assert_same_rows(JOBS["crowd_effects_comparison"](spark, folder), expected)


def test_recovers_synthetic_rating_order_effect(spark):
    df = spark.range(4000).selectExpr(
        *(
            "id AS row_id",
            "id % 20 AS movie_id",
            "id AS rated_at",
            "3D AS rating",
            "id % 7 > 0 AS is_train",
        ),
        "if(id < 1200, 0.7D, -0.3D) AS residual",
    )
    errors = {row.model: row.rmse for row in compare_crowd_effects(df).collect()}
    assert (
        errors["order"] < 0.2 * errors["baseline"]
        and errors["anchor"] > 0.95 * errors["baseline"]
    )


def test_comparisons_return_one_row_per_model_for_empty_input(spark, empty_dir):
    names = ("crowd_effects_comparison", "recommendation_ranking_quality")
    crowd, ranking = run_concurrently(
        spark,
        *(partial(lambda job: job(spark, empty_dir).collect(), JOBS[n]) for n in names),
    )
    assert [row[1:] for row in crowd] == [(0, None, False)] * 5
    assert [row[1:] for row in ranking] == [(0, 0, 0, None, None, None)] * 3
