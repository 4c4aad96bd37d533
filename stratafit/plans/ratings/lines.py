"""Ingest uncompressed rating and catalogue files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafit.functions.text import extract_title_year
from stratafit.operators.joins import lookup_join
from stratafit.sources.folders import read_line_folder
from stratafit.sources.lines import (
    parse_movie_lines,
    parse_rating_lines,
    rejected_rating_lines,
    validate_rating_lines,
    with_rejection_reason,
)
from stratafit.sources.tables import read_table
from stratafit.storage.scratch import materialize
from stratafit.storage.tables import OutputFolder


def load_rating_files(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Load a folder of '::'-delimited rating files into a typed table, quarantining invalid lines."""
    lines = read_line_folder(spark, folder)
    output = OutputFolder(spark, output_dir)
    ratings = output.table("ratings")
    rejected = ratings.replace_sifted(validate_rating_lines(lines))
    output.write(
        "rejected_lines", with_rejection_reason(rejected.select(lines.columns))
    )
    return ratings.read()


def rating_lines_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every invalid rating line with its rejection reason."""
    rejected = rejected_rating_lines(read_table(spark, data_dir, "rating_lines"))
    return OutputFolder(spark, output_dir).write("rejected_lines", rejected)


def movie_lines_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse catalogue lines into ID, title, genres and release year, producing one row per input line."""
    parsed = parse_movie_lines(read_table(spark, data_dir, "movie_lines"))
    catalogue = parsed.select(
        "line_id",
        "movie_id",
        "title",
        "genres",
        extract_title_year("title").alias("movie_year"),
    )
    return OutputFolder(spark, output_dir).write("catalogue", catalogue)


def raw_lines_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join raw rating lines to raw catalogue lines, and report duplicate movie IDs.

    Duplicates fan out the join: each rating appears once per matching catalogue line.
    """
    output = OutputFolder(spark, output_dir)
    movies = parse_movie_lines(read_table(spark, data_dir, "movie_lines")).filter(
        "movie_id IS NOT NULL"
    )
    versions = materialize(
        movies.groupBy("movie_id", "title", "genres").agg(F.expr("count(*) AS n_lines"))
    )
    line_counts = versions.groupBy("movie_id").agg(
        F.expr("sum(n_lines) AS n_lines"), F.expr("count(*) AS n_versions")
    )
    output.write("repeated_movies", line_counts.filter("n_lines > 1"))

    ratings = parse_rating_lines(
        read_table(spark, data_dir, "rating_lines").select("raw_line")
    )
    joined = lookup_join(ratings, versions, "movie_id").selectExpr(
        "*", "explode(sequence(1, coalesce(n_lines, 1)))"
    )
    return output.write(
        "joined_ratings", joined.select(*ratings.columns, "title", "genres")
    )
