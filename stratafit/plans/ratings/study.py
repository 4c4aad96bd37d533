"""End-to-end rating pipeline, from a folder of zipped exports to the table of ten error metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratafit.models.effects import EffectModel
from stratafit.operators.histograms import histogram
from stratafit.plans.ratings.archives import (
    MOVIES_MEMBER,
    RATINGS_MEMBER,
    ArchiveLoader,
)
from stratafit.plans.ratings.comparison import error_table, fit_rating_model
from stratafit.plans.ratings.exploration import activity_histogram, count_entities
from stratafit.plans.ratings.preparation import RatingSets, prepare_sets
from stratafit.session import run_concurrently
from stratafit.sources.folders import read_archive_folder
from stratafit.storage.tables import OutputFolder


def run_rating_study(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    ratings_member: str = RATINGS_MEMBER,
    movies_member: str = MOVIES_MEMBER,
) -> DataFrame:
    """Load, split, clean and profile the ratings in a folder of zip files, and compare nine models.

    Every stage writes a table to the output folder. Rerunning with the same output folder runs
    the missing stages and skips completed ones, so use a new output folder to include
    additional archives.
    """
    output = OutputFolder(spark, output_dir, resume=True)
    loader = ArchiveLoader(output, ratings_member, movies_member)

    def load_movies() -> DataFrame:
        loader.load(read_archive_folder(spark, folder))
        return loader.catalogue.read().select("movie_id", "title", "genres")

    movies = output.stage("movies", load_movies)
    ratings = loader.ratings.read().selectExpr(
        "concat_ws('-', archive_id, line_no) AS row_id",
        "* EXCEPT (archive_id, line_no)",
    )
    splits, _ = run_concurrently(
        spark,
        lambda: prepare_sets(ratings, movies, output),
        lambda: output.stage("entity_counts", lambda: count_entities(ratings, movies)),
    )
    error_metrics, _ = run_concurrently(
        spark,
        lambda: output.stage("errors", lambda: _compare_models(splits, output)),
        lambda: _write_histograms(splits.train, output),
    )
    return error_metrics


def _compare_models(splits: RatingSets, output: OutputFolder) -> DataFrame:
    model = EffectModel.load_or_fit(
        output.subfolder("rating_model"), lambda: fit_rating_model(splits)
    )
    return error_table(model, splits)


def _write_histograms(train: DataFrame, output: OutputFolder) -> None:
    output.stage("rating_histogram", lambda: histogram(train, "rating"))
    output.stage("ratings_per_movie", lambda: activity_histogram(train, "movie"))
    output.stage("ratings_per_user", lambda: activity_histogram(train, "user"))
