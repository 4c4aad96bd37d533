"""Parquet tables with crash-safe, idempotent writes that any Parquet reader can open.

Each write goes to a new numbered subfolder of the table and takes effect only once committed.
Nothing is overwritten or deleted, so this library's readers keep a consistent snapshot while a job
replaces the table. Each table supports a single writer at a time.

External readers open the table's root folder. They see only its `version=<number>` subfolders, which
together contain each current row exactly once. An appended batch becomes a version folder without
being copied. Replaced or upserted tables store their writes under `_log` and publish a copy.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratafit.operators.marks import split_by_bloom_filter
from stratafit.storage.files import child, exists, list_committed_folders, rename
from stratafit.storage.scratch import make_scratch_path

BATCHES_PER_COMPACTION = 32

# Struct column that is non-null for rows rejected from a batch. It is always null in the table's data files.
ASIDE = "_aside"

_LOG = "_log"

Merge = Callable[[DataFrame], DataFrame]


class _Part(NamedTuple):
    number: int
    is_full: bool
    folder: str


class Table:
    """A versioned Parquet output table.

    If `merge` is given, adding a batch is an upsert. The function must combine rows sharing a key into
    one row with the same schema. Write cost depends only on the batch size: parts are merged on read
    and compacted into a full snapshot every `BATCHES_PER_COMPACTION` batches. If `keys` is given,
    existing rows whose key appears in no later batch are read without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Merge | None = None,
        keys: Sequence[str] = (),
        is_kept: bool = True,
    ):
        self._spark = spark
        self._path = path
        self._merge = merge
        self._keys = keys
        self._is_kept = is_kept
        self._schema: StructType | None = None
        matches = (
            re.fullmatch(r"version=(\d+)", name)
            for name in list_committed_folders(spark, path)
        )
        self._visible = sorted(_Part(int(m[1]), False, m[0]) for m in matches if m)
        matches = (
            re.fullmatch(r"(\d+)-(full|batch)-\w+", name)
            for name in list_committed_folders(spark, child(path, _LOG))
        )
        self._logged = sorted(
            _Part(int(m[1]), m[2] == "full", child(_LOG, m[0])) for m in matches if m
        )

    def exists(self) -> bool:
        """Return whether the table has a committed write."""
        return bool(self._live_parts())

    @property
    def last_batch_no(self) -> int:
        """The number of the latest committed write, or -1 if there is none."""
        return self._live_parts()[-1].number if self.exists() else -1

    def read(self) -> DataFrame:
        """Read the current rows. An upserted table opened without `merge` returns its last published version."""
        parts = self._live_parts()
        if len(parts) > 1 and self._merge:
            return self._fold(parts)
        parts = parts if len(parts) == 1 else self._visible
        if not parts:
            raise FileNotFoundError(f"No finished table at {self._path}")
        return self._scan(parts)

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the table's contents with `rows` and return the stored result."""
        self._log(rows, self.last_batch_no + 1, is_full=True, partition_by=partition_by)
        return self.publish(partition_by)

    def add_batch(
        self, batch_no: int, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append or upsert a batch, skipping it if already committed. Batch numbers increase from 0."""
        if batch_no <= self.last_batch_no:
            return
        if not self._merge:
            self._expect_plain_batches()
            self._reveal(self._write_hidden(rows, partition_by), batch_no)
            return
        self._log(self._merge(rows), batch_no, is_full=False)
        if len(self._live_parts()) > BATCHES_PER_COMPACTION:
            self._log(self.read(), batch_no, is_full=True)

    def add_sifted(self, batch_no: int, rows: DataFrame) -> DataFrame:
        """Append rows with a null `ASIDE` struct as a batch and return the rejected rows with that struct flattened.

        The input is computed once and written partitioned by outcome. The accepted partition is
        renamed to become the batch, which avoids caching or copying it.
        """
        self._expect_plain_batches()
        accepted_folder, rejected_df = self._sift(rows)
        if batch_no > self.last_batch_no:
            self._reveal(accepted_folder, batch_no)
        return rejected_df

    def replace_sifted(self, rows: DataFrame) -> DataFrame:
        """Like `add_sifted`, but replace the table's contents with the accepted rows."""
        accepted_folder, rejected_df = self._sift(rows)
        part = _make_log_part(self.last_batch_no + 1, is_full=True)
        rename(self._spark, self._path, accepted_folder, part.folder)
        self._logged.append(part)
        self.publish()
        return rejected_df

    def read_batch(self, batch_no: int) -> DataFrame:
        """Read a single batch of an append-only table."""
        self._expect_plain_batches()
        parts = [part for part in self._visible if part.number == batch_no]
        if not parts:
            raise FileNotFoundError(f"No finished batch {batch_no} at {self._path}")
        return self._scan(parts)

    def publish(self, partition_by: Sequence[str] = ()) -> DataFrame:
        """Publish the latest version for external readers (skipped for scratch tables) and return its rows."""
        if (
            self._is_kept
            and self._logged
            and [part.number for part in self._visible] != [self.last_batch_no]
        ):
            staging_folder = self._write_hidden(self.read(), partition_by)
            while self._visible:
                rename(
                    self._spark,
                    self._path,
                    self._visible.pop().folder,
                    f"_retired-{uuid.uuid4().hex[:12]}",
                )
            self._reveal(staging_folder, self.last_batch_no)
        return self.read()

    def _expect_plain_batches(self) -> None:
        if self._merge or self._logged:
            raise ValueError(
                f"The table at {self._path} is replaced or merged, and takes no plain batches."
            )

    def _live_parts(self) -> list[_Part]:
        start = max(
            (i for i, part in enumerate(self._logged) if part.is_full), default=0
        )
        return self._logged[start:] or self._visible

    def _fold(self, parts: Sequence[_Part]) -> DataFrame:
        if not self._keys:
            return self._merge(self._scan(parts))
        base_df = self._scan(parts[:1])
        updates_df = self._scan(parts[1:])
        candidates_df, unchanged_df = split_by_bloom_filter(
            base_df, self._keys, updates_df.select(*self._keys)
        )
        return unchanged_df.unionByName(
            self._merge(candidates_df.unionByName(updates_df))
        )

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        return reader.parquet(*(child(self._path, part.folder) for part in parts)).drop(
            ASIDE
        )

    def _log(
        self,
        rows: DataFrame,
        number: int,
        is_full: bool,
        partition_by: Sequence[str] = (),
    ) -> None:
        part = _make_log_part(number, is_full)
        self._write(rows, part.folder, partition_by)
        self._logged.append(part)

    def _sift(self, rows: DataFrame) -> tuple[str, DataFrame]:
        """Stage rows partitioned by outcome. Return the accepted rows' committed folder and the stored rejected rows."""
        staging_folder = self._write_hidden(
            rows.withColumn("is_added", F.isnull(ASIDE)), ["is_added"]
        )
        self._schema = rows.schema
        accepted_folder, rejected_folder = (
            child(staging_folder, f"is_added={outcome}")
            for outcome in ("true", "false")
        )
        # An empty append writes the _SUCCESS marker and records the schema if the folder has no data files.
        _writer_with_success_marker(rows.limit(0)).parquet(
            child(self._path, accepted_folder), mode="append"
        )
        paths = [
            path
            for path in [child(self._path, rejected_folder)]
            if exists(self._spark, path)
        ]
        rejected_df = self._spark.read.schema(rows.schema).parquet(*paths)
        return accepted_folder, rejected_df.selectExpr(
            f"* EXCEPT ({ASIDE})", f"{ASIDE}.*"
        )

    def _write_hidden(self, rows: DataFrame, partition_by: Sequence[str]) -> str:
        folder = child(_LOG, f"pending-{uuid.uuid4().hex[:12]}")
        self._write(rows, folder, partition_by)
        return folder

    def _reveal(self, staging_folder: str, number: int) -> None:
        part = _Part(number, False, f"version={number:08d}")
        rename(self._spark, self._path, staging_folder, part.folder)
        self._visible.append(part)

    def _write(self, rows: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
        path = child(self._path, folder)
        _writer_with_success_marker(rows).parquet(
            path, partitionBy=list(partition_by) or None
        )
        self._schema = rows.schema
        if (
            partition_by
            and not self._spark.read.schema(rows.schema).parquet(path).inputFiles()
        ):
            # An empty partitioned write leaves no file from which readers can infer the schema.
            rows.limit(0).write.parquet(path, mode="append")


class OutputFolder:
    """A job's named output tables. Uses scratch storage if no path is given."""

    def __init__(
        self, spark: SparkSession, path: str | None = None, resume: bool = False
    ):
        self.spark = spark
        self.path = str(path) if path else make_scratch_path(spark)
        self._resume, self._is_kept = resume, bool(path)

    def subfolder(self, name: str) -> OutputFolder:
        """Return a nested output folder with the same settings."""
        folder = OutputFolder(self.spark, child(self.path, name), self._resume)
        folder._is_kept = self._is_kept
        return folder

    def table(
        self, name: str, merge: Merge | None = None, keys: Sequence[str] = ()
    ) -> Table:
        """Open a table, which need not exist yet."""
        return Table(self.spark, child(self.path, name), merge, keys, self._is_kept)

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a table."""
        return self.table(name).read()

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace a table's contents and return the stored result."""
        return self.table(name).replace(rows, partition_by)

    def is_finished(self, name: str) -> bool:
        """Return whether resume mode is enabled and the table is already committed."""
        return self._resume and self.table(name).exists()

    def stage(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Build and write a table. In resume mode it is written only once, so no separate published copy is needed."""
        if not self._resume:
            return self.write(name, build(), partition_by)
        table = self.table(name)
        if not table.exists():
            table.add_batch(0, build(), partition_by)
        return table.read()


def _make_log_part(number: int, is_full: bool) -> _Part:
    return _Part(
        number,
        is_full,
        child(
            _LOG,
            f"{number:08d}-{'full' if is_full else 'batch'}-{uuid.uuid4().hex[:12]}",
        ),
    )


def _writer_with_success_marker(rows: DataFrame) -> DataFrameWriter:
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
