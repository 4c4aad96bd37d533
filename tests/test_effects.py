"""Tests for additive and factor models of ratings."""

from __future__ import annotations

import numpy as np
import pytest

from stratafit.models.effects import EffectModel, Term
from stratafit.plans.ratings.effects import converged_movie_user_effects, fit_movie_user
from stratafit.session import create_local_dataframe
from stratafit.storage.tables import OutputFolder
from tests.support import as_tuples, assert_same_rows, run_sql

TRAIN = [(1, 10, 5), (1, 20, 3), (2, 10, 4), (2, 20, 2), (3, 10, 3), (3, 30, 1)]
TEST = [(1, 30, 2.5), (3, 20, 2), (2, 30, 1.5), (2, 40, 3)]


def ratings(spark, rows):
    return create_local_dataframe(
        spark, rows, "user_id long, movie_id long, rating double"
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_movie_user(ratings(spark, TRAIN)).with_shrunk("movie", "movie_reg", 1.5)


def test_fits_expected_effects_on_small_dataset(model):
    assert model.mu == 3
    assert_same_rows(
        model.tables["movie_id"].select("movie_id", "b_movie"),
        [(10, 1.0), (20, -0.5), (30, -2.0)],
    )
    assert_same_rows(
        model.tables["user_id"].select("user_id", "b_user"),
        [(1, 0.75), (2, -0.25), (3, -0.5)],
    )


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(OutputFolder(spark, tmp_path))
    loaded = EffectModel.load(OutputFolder(spark, tmp_path))
    assert (loaded.label, loaded.mu, loaded.terms) == (
        model.label,
        model.mu,
        model.terms,
    )
    assert_same_rows(loaded.long_form(), as_tuples(model.long_form()))


def test_extend_rejects_already_fitted_key(spark, model):
    with pytest.raises(ValueError, match="movie_id"):
        model.extend(ratings(spark, TRAIN), Term("again", "movie_id", after=("user",)))


def test_joint_effects_satisfy_normal_equations(spark, odd_dir, tmp_path):
    effects_pdf = (
        converged_movie_user_effects(spark, odd_dir, tmp_path).toArrow().to_pandas()
    )
    effects_pdf = effects_pdf.set_index(["kind", "entity_id"])
    ratings_pdf = run_sql(
        "FROM ratings WHERE rating BETWEEN 0.5 AND 5", odd_dir
    ).to_pandas()
    for kind, other_kind in (("movie", "user"), ("user", "movie")):
        residuals = (
            ratings_pdf.rating
            - ratings_pdf.rating.mean()
            - ratings_pdf[f"{other_kind}_id"].map(effects_pdf.effect[other_kind])
        )
        groups = residuals.groupby(ratings_pdf[f"{kind}_id"])
        assert effects_pdf.n[kind].to_dict() == groups.size().to_dict()
        assert (
            effects_pdf.effect[kind] - groups.sum() / (groups.size() + 4)
        ).abs().max() <= 0.001
    convergence = OutputFolder(spark, tmp_path).read("convergence").first()
    assert convergence.n_rounds > 1
    assert convergence.last_change <= 0.001
