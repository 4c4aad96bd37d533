"""Validation and incremental ingestion of zipped rating and movie exports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafit.functions.sql import text
from stratafit.sources.archives import (
    explode_block_lines,
    select_member_lines,
    get_archive_metadata,
    unpack,
)
from stratafit.sources.folders import read_archive_folder
from stratafit.sources.lines import (
    IS_VALID_LINE,
    parse_movie_lines,
    validate_rating_lines,
    with_rejection_reason,
)
from stratafit.sources.tables import read_table
from stratafit.storage.scratch import materialize
from stratafit.storage.tables import OutputFolder, Table

# The archive members that hold an export's ratings and its new or corrected movies.
RATINGS_MEMBER = "export/ratings.dat"
MOVIES_MEMBER = "export/movies.dat"

# A file whose size or modification time has changed counts as a new delivery.
_FILE_KEY = ["archive_id", "file_name", "file_size", "modified_at"]
# A file that was deleted or modified after being recorded in the manifest gets a null status.
_STATUS_SQL = """CASE WHEN refusal IS NOT NULL THEN 'refused'
                  WHEN damage IS NOT NULL THEN 'damaged'
                  WHEN digest = loaded_digest THEN 'repeated'
                  WHEN digest <> loaded_digest THEN 'conflicting'
                  WHEN digest IS NOT NULL THEN 'loaded' END"""


@dataclass(frozen=True)
class ArchiveLoader:
    """Idempotent loader that ingests each archive id once, regardless of redeliveries or reruns.

    The `deliveries` table records one `status` per file:

    - `loaded`;
    - `damaged` or, if it could not be opened at all, `refused`, with the reason in `damage`. It is
      retried when the file changes, and its id may also be redelivered under another file name;
    - `repeated`, if an archive with the same id and digest has already been loaded;
    - `conflicting`, if the id was loaded with a different digest. It is loaded once given an unused id.

    A member that is set to None is not loaded.
    """

    output: OutputFolder
    ratings_member: str | None = RATINGS_MEMBER
    movies_member: str | None = MOVIES_MEMBER

    @property
    def ratings(self) -> Table:
        """All valid rating lines, each with its `archive_id` and `line_no`."""
        return self.output.table("ratings")

    @property
    def catalogue(self) -> Table:
        """The latest record for each movie, with its version count in `n_versions`."""
        return self.output.table("catalogue", merge=_get_latest_entries)

    def load(self, archives: DataFrame) -> None:
        """Load the archives that no previous run has processed.

        A batch's files are recorded in `manifest` first and committed to `deliveries` last. An
        interrupted batch is resumed with exactly its manifest files before a new one starts. One
        batch covers all new files, except that files sharing an id go into successive batches.
        """
        manifest = self.output.table("manifest")
        deliveries = self.output.table("deliveries")
        if manifest.last_batch_no > deliveries.last_batch_no:
            self._load_last_batch(archives, manifest, deliveries)
        has_pending = True
        while has_pending:
            batch_no = manifest.last_batch_no + 1
            manifest.add_batch(
                batch_no,
                _select_pending_files(archives, deliveries).withColumn(
                    "batch_no", F.lit(batch_no)
                ),
            )
            has_pending = self._load_last_batch(archives, manifest, deliveries)

    def _load_last_batch(
        self, archives: DataFrame, manifest: Table, deliveries: Table
    ) -> bool:
        """Load the latest manifest batch and return whether any files are still pending."""
        batch_no = manifest.last_batch_no
        files = manifest.read().filter(f"batch_no = {batch_no}")
        [(min_archive_id, min_modified_micros, has_pending, has_redeliveries)] = (
            files.filter("refusal IS NULL")
            .selectExpr(
                *("min(archive_id)", "min(unix_micros(modified_at))"),
                *("bool_or(n_with_id > 1 AND NOT is_repeat)", "bool_or(is_repeat)"),
            )
            .collect()
        )
        # These filters let Spark prune older files without reading them.
        is_recent = (F.col("archive_id") >= min_archive_id) & (
            F.unix_micros("modified_at") >= min_modified_micros
        )
        recent = archives.filter(is_recent & F.isnull("refusal"))
        new_archives = recent.join(
            files.filter("NOT is_repeat"), _FILE_KEY, "left_semi"
        )
        redeliveries = recent.join(files.filter("is_repeat"), _FILE_KEY, "left_semi")
        members = [
            member for member in (self.ratings_member, self.movies_member) if member
        ]
        remaining = self._load_ratings(
            explode_block_lines(unpack(new_archives, members)), batch_no
        )
        if self.movies_member:
            self._load_movies(
                select_member_lines(remaining, self.movies_member), batch_no
            )
        metadata = (
            get_archive_metadata(remaining).union(
                get_archive_metadata(unpack(redeliveries, []))
            )
            if has_redeliveries
            else get_archive_metadata(remaining)
        )
        statuses = files.join(metadata, ["archive_id", "file_name"], "left").selectExpr(
            *_FILE_KEY,
            f"{_STATUS_SQL} AS status",
            "coalesce(refusal, damage) AS damage",
            "digest",
        )
        deliveries.add_batch(batch_no, statuses.filter("status IS NOT NULL"))
        return bool(has_pending)

    def _load_ratings(self, lines: DataFrame, batch_no: int) -> DataFrame:
        """Write valid rating lines in a single pass over the archives, and return the remaining rows."""
        if not self.ratings_member:
            return materialize(lines)
        validated = validate_rating_lines(
            lines, ["archive_id", "line_no"], F.col("member") == self.ratings_member
        )
        remaining = self.ratings.add_sifted(batch_no, validated)
        rejected = with_rejection_reason(
            select_member_lines(remaining, self.ratings_member)
        )
        self.output.table("rejected_rating_lines").add_batch(batch_no, rejected)
        return remaining

    def _load_movies(self, lines: DataFrame, batch_no: int) -> None:
        parsed = parse_movie_lines(lines)
        entries = parsed.filter("movie_id IS NOT NULL").selectExpr(
            "*", "1L AS n_versions"
        )
        self.catalogue.add_batch(batch_no, entries)
        rejected = parsed.filter("movie_id IS NULL").selectExpr(
            *lines.columns, "'bad_id' AS reason"
        )
        self.output.table("rejected_movie_lines").add_batch(batch_no, rejected)


def load_archived_ratings(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    member: str = RATINGS_MEMBER,
) -> DataFrame:
    """Append the ratings from a folder's new zip archives to a table, quarantining invalid input."""
    loader = ArchiveLoader(
        OutputFolder(spark, output_dir), ratings_member=member, movies_member=None
    )
    loader.load(read_archive_folder(spark, folder))
    return loader.ratings.read()


def archive_catalogue_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the movies from new archives into the catalogue, keeping the latest entry per movie."""
    loader = ArchiveLoader(OutputFolder(spark, output_dir), ratings_member=None)
    # Table rows are immutable, so placeholders suffice for file size and modification time.
    placeholder_columns = (
        "0L AS file_size",
        "timestamp_seconds(0) AS modified_at",
        "string(NULL) AS refusal",
    )
    loader.load(
        read_table(spark, data_dir, "rating_archives").selectExpr(
            "*", *placeholder_columns
        )
    )
    return loader.catalogue.read().select(
        "movie_id", "title", "genres", "archive_id", "n_versions"
    )


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit archives before loading: flag corrupt or incomplete ones and count their valid lines."""
    blocks = unpack(
        read_table(spark, data_dir, "rating_archives"), [RATINGS_MEMBER, MOVIES_MEMBER]
    )
    in_ratings, in_movies = (
        f"member <=> {text(member)}" for member in (RATINGS_MEMBER, MOVIES_MEMBER)
    )
    status = f"""CASE WHEN count(damage) > 0 THEN 'damaged'
                      WHEN NOT bool_or({in_ratings}) THEN 'no_ratings'
                      WHEN NOT bool_or({in_movies}) THEN 'no_movies'
                      ELSE 'complete' END"""
    return (
        explode_block_lines(blocks)
        .groupBy("archive_id")
        .agg(
            F.expr(f"{status} AS status"),
            F.expr(
                f"count_if({in_ratings} AND raw_line IS NOT NULL) AS n_rating_lines"
            ),
            F.expr(f"count_if({in_ratings} AND {IS_VALID_LINE}) AS n_good"),
            F.expr(f"count_if({in_movies} AND raw_line IS NOT NULL) AS n_movie_lines"),
        )
    )


def _select_pending_files(archives: DataFrame, deliveries: Table) -> DataFrame:
    """Select unprocessed files: refused files, redeliveries of loaded ids, and the first by name for each other id."""
    files = archives.select(*_FILE_KEY, "refusal")
    if deliveries.exists():
        processed = deliveries.read()
        loaded = processed.filter("status = 'loaded'").selectExpr(
            "archive_id", "digest AS loaded_digest"
        )
        files = files.join(processed, _FILE_KEY, "left_anti").join(
            loaded, "archive_id", "left"
        )
    else:
        files = files.selectExpr("*", "string(NULL) AS loaded_digest")
    id_window = "OVER (PARTITION BY archive_id, refusal)"
    return (
        files.selectExpr(
            "*",
            "loaded_digest IS NOT NULL AS is_repeat",
            f"count(*) {id_window} AS n_with_id",
        )
        .withColumn("first_name", F.expr(f"min(file_name) {id_window}"))
        .filter("is_repeat OR refusal IS NOT NULL OR file_name = first_name")
        .drop("first_name")
    )


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    latest = entries.groupBy("movie_id").agg(
        F.expr("max(struct(archive_id, line_no, title, genres)) AS latest"),
        F.expr("sum(n_versions) AS n_versions"),
    )
    return latest.select("movie_id", "latest.*", "n_versions")
