"""Filter the rating event feed against the history before loading or scoring it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratafit.operators.joins import (
    estimate_key_frequencies,
    lookup_join,
    null_safe_anti_join,
)
from stratafit.plans.ratings.preparation import read_valid_ratings
from stratafit.sources.tables import read_table
from stratafit.storage.scratch import materialize
from stratafit.storage.tables import OutputFolder


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the feed events, ignoring arrival time."""
    return materialize(
        read_table(spark, data_dir, "rating_feed").drop("arrived_at").distinct()
    )


def feed_new_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with no match in the history on user, movie, rating and timestamp."""
    return null_safe_anti_join(
        read_events(spark, data_dir), read_table(spark, data_dir, "ratings")
    )


def feed_scorable_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return events whose user and movie both have valid historical ratings; write cold-start events separately."""
    events = read_events(spark, data_dir)
    ratings = read_valid_ratings(spark, data_dir)
    matched = events
    for key in ("movie_id", "user_id"):
        matched = lookup_join(
            matched,
            ratings.select(key).distinct(),
            key,
            "left_semi",
            estimate_key_frequencies(events, [key]),
        )
    output = OutputFolder(spark, output_dir)
    scorable_events = output.write("scorable_events", matched.select(events.columns))
    output.write(
        "cold_start_events", events.join(scorable_events, "event_id", "left_anti")
    )
    return scorable_events
