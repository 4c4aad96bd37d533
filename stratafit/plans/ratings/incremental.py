"""Tables bootstrapped from the rating history and updated incrementally from the feed.

The history is batch 0. Later batch numbers must increase. Replaying a batch is idempotent,
whether or not it had completed. The jobs track feed progress by file, so events may arrive
out of order.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafit.functions.sql import double
from stratafit.operators.totals import add_up
from stratafit.plans.ratings.effects import PENALTY
from stratafit.plans.ratings.preparation import IS_ON_SCALE
from stratafit.sources.tables import read_table, stream_table
from stratafit.storage.tables import OutputFolder, Table
from stratafit.streaming.runner import process_available_batches

N_BATCHES = 3
# Each micro-batch is hashed by event ID into this many buckets; a table batch covers a range of buckets.
SLOTS = 1000

_EVENT_REJECT_REASON_SQL = f"""CASE WHEN NOT coalesce({IS_ON_SCALE}, false) THEN 'bad_rating'
                        WHEN rated_at IS NULL THEN 'no_time' END"""


@dataclass(frozen=True)
class CurrentRatings:
    """The latest rating per user and movie. Timestamp ties prefer the feed, then the higher ID."""

    output: OutputFolder

    def load_history(self, ratings: DataFrame) -> None:
        """Load the rating history as batch 0."""
        self._table.add_batch(0, self._versions(ratings, "history", "row_id"))

    def apply(self, batch_no: int, events: DataFrame) -> None:
        """Upsert a batch of events, quarantining those with an invalid rating or a null timestamp."""
        invalid_events = events.selectExpr(
            "*", f"{_EVENT_REJECT_REASON_SQL} AS reason"
        ).filter("reason IS NOT NULL")
        self.output.table("invalid_events").add_batch(batch_no, invalid_events)
        self._table.add_batch(batch_no, self._versions(events, "feed", "event_id"))

    def progress(self) -> tuple[int, int]:
        """Return the last completed and last started batch numbers."""
        return self._table.last_batch_no, max(
            self.output.table("invalid_events").last_batch_no, 0
        )

    def read(self) -> DataFrame:
        """Publish and return the current table, with the `origin` and `origin_id` of each rating."""
        return self._table.publish()

    @property
    def _table(self) -> Table:
        return self.output.table(
            "current_ratings", merge=self._latest, keys=["user_id", "movie_id"]
        )

    @staticmethod
    def _versions(df: DataFrame, origin: str, id_column: str) -> DataFrame:
        valid_ratings = df.filter(f"{IS_ON_SCALE} AND rated_at IS NOT NULL")
        return valid_ratings.selectExpr(
            "*", f"'{origin}' AS origin", f"{id_column} AS origin_id"
        )

    @staticmethod
    def _latest(versions: DataFrame) -> DataFrame:
        latest = F.expr(
            "max(struct(rated_at, origin = 'feed' AS is_feed, origin_id, rating)) AS latest"
        )
        latest_ratings = (
            versions.groupBy("user_id", "movie_id")
            .agg(latest)
            .select("user_id", "movie_id", "latest.*")
        )
        return latest_ratings.selectExpr(
            "user_id",
            "movie_id",
            "rating",
            "rated_at",
            "if(is_feed, 'feed', 'history') AS origin",
            "origin_id",
        )


@dataclass(frozen=True)
class MovieStatistics:
    """Per-movie rating counts and sums, sufficient to compute effects without rescanning the ratings."""

    output: OutputFolder

    def load_history(self, ratings: DataFrame) -> None:
        """Load the counts and sums of the rating history as batch 0."""
        self._table.add_batch(
            0, self._contributions(ratings.filter(IS_ON_SCALE), is_feed=False)
        )

    def apply(self, batch_no: int, events: DataFrame) -> None:
        """Add a batch's valid events to the statistics, deduplicating against earlier batches."""
        processed_events = self.output.table("counted_events")
        new_events = (
            events.filter(IS_ON_SCALE)
            .select("event_id", "movie_id", "rating")
            .distinct()
        )
        if processed_events.exists():
            new_events = new_events.join(
                processed_events.read(), "event_id", "left_anti"
            )
        self._table.add_batch(batch_no, self._contributions(new_events, is_feed=True))
        # Write the event IDs last so that retrying an interrupted batch does not drop its events as duplicates.
        processed_events.add_batch(batch_no, new_events.select("event_id"))

    def progress(self) -> tuple[int, int]:
        """Return the last completed and last started batch numbers."""
        return (
            max(self.output.table("counted_events").last_batch_no, 0),
            self._table.last_batch_no,
        )

    def effects(self, penalty: float = PENALTY) -> DataFrame:
        """Publish the statistics and return them with each movie's shrunk `effect` relative to the current mean."""
        return with_shrunk_effect(
            self._table.publish(), "n_history + n_feed", penalty
        ).drop("mu")

    @property
    def _table(self) -> Table:
        return self.output.table(
            "movie_statistics", merge=lambda df: add_up(df, "movie_id")
        )

    @staticmethod
    def _contributions(df: DataFrame, is_feed: bool) -> DataFrame:
        return df.selectExpr(
            "movie_id",
            f"{int(not is_feed)} AS n_history",
            f"{int(is_feed)} AS n_feed",
            "rating AS rating_sum",
        )


def with_shrunk_effect(
    statistics: DataFrame, count_sql: str, penalty: float
) -> DataFrame:
    """Add the global mean `mu` and the shrunk `effect` to per-movie statistics with a `rating_sum` column."""
    [(mu,)] = statistics.selectExpr(f"sum(rating_sum) / sum({count_sql})").collect()
    effect_sql = f"(rating_sum - ({count_sql}) * {double(mu)}) / ({count_sql} + {double(penalty)})"
    return statistics.selectExpr("*", f"{double(mu)} AS mu", f"{effect_sql} AS effect")


def ingest_feed(
    sink: CurrentRatings | MovieStatistics,
    history: DataFrame,
    feed: DataFrame,
    n_batches: int,
) -> None:
    """Load the history if needed, then apply the streaming `feed` files not fully processed by an earlier run.

    Each micro-batch is split into `n_batches` table batches, numbered by their last hash bucket.
    On restart, Spark replays the same micro-batch and the interrupted table batch is retried first.
    """

    def process_micro_batch(events: DataFrame, micro_batch_no: int) -> None:
        (last_completed, last_started), offset = (
            sink.progress(),
            (micro_batch_no - 1) * SLOTS,
        )
        batch_ends = (offset + SLOTS * i // n_batches for i in range(1, n_batches + 1))
        bucket = F.pmod(F.xxhash64("event_id"), F.lit(SLOTS)) + offset + 1
        for start, end in pairwise(
            sorted(
                {
                    last_completed,
                    last_started,
                    *(end for end in batch_ends if end > last_started),
                }
            )
        ):
            sink.apply(end, events.filter(bucket.between(start + 1, end)))

    if n_batches < 1:
        raise ValueError(f"A delivery needs at least one batch, not {n_batches}.")
    sink.load_history(history)
    process_available_batches(
        feed, sink.output, type(sink).__name__, process_micro_batch
    )


def ratings_upsert_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Upsert new and changed ratings from the feed, keeping the latest rating per user and movie."""
    current = CurrentRatings(OutputFolder(spark, output_dir))
    ingest_feed(
        current,
        read_table(spark, data_dir, "ratings"),
        stream_table(spark, data_dir, "rating_feed"),
        n_batches,
    )
    return current.read()


def movie_statistics_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = N_BATCHES,
    penalty: float = PENALTY,
) -> DataFrame:
    """Merge feed batches into the stored sums and counts, then recompute the shrunk movie effects."""
    statistics = MovieStatistics(OutputFolder(spark, output_dir))
    ingest_feed(
        statistics,
        read_table(spark, data_dir, "ratings"),
        stream_table(spark, data_dir, "rating_feed"),
        n_batches,
    )
    return statistics.effects(penalty)
