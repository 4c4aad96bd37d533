"""Intermediate results stored in the cluster's shared folder, so they survive executor loss."""

from __future__ import annotations

import functools
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stratafit.session import get_shuffle_parallelism
from stratafit.storage.files import ManagedFolder, child, make_temporary_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
PARTITIONS_PER_SIDE_TASK = 32


def make_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is accessible to all executors and valid until the application ends."""
    return child(
        _get_application_folder(spark, _get_shared_folder(spark)), uuid.uuid4().hex
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back to truncate its lineage.

    Parquet is preferred over an RDD checkpoint: later reads benefit from column pruning, and
    the file sizes let the optimizer decide whether the table can be broadcast in a join.
    """
    return _write_and_read(rows, make_scratch_path(rows.sparkSession))


def coalesce_side_table(rows: DataFrame) -> DataFrame:
    """Coalesce a side table (e.g. keys or counts) into fewer tasks and files while still using all cores.

    Shuffle partitions are sized for the main dataset. Each task still processes its partitions sequentially.
    """
    spark = rows.sparkSession
    return rows.coalesce(
        max(
            spark.sparkContext.defaultParallelism,
            get_shuffle_parallelism(spark) // PARTITIONS_PER_SIDE_TASK,
        )
    )


@contextmanager
def materialized(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on exit. Intended for copies of large tables.

    Filters on the `partition_by` columns benefit from partition pruning.
    """
    folder = _create_scratch_folder(rows.sparkSession)
    try:
        yield _write_and_read(rows, child(folder.path, "rows"), partition_by)
    finally:
        folder.remove()


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm, retaining only the latest checkpoint."""

    def __init__(self) -> None:
        self._folder: ManagedFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, which may depend on the previous checkpoint, then delete that checkpoint."""
        previous_folder, self._folder = self._folder, _create_scratch_folder(
            rows.sparkSession
        )
        checkpoint_df = _write_and_read(rows, child(self._folder.path, "rows"))
        if previous_folder:
            previous_folder.remove()
        return checkpoint_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    return ManagedFolder(
        spark, _get_application_folder(spark, _get_shared_folder(spark))
    )


def _write_and_read(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stratafit-"))
    return spark.sparkContext.getCheckpointDir()


@functools.lru_cache(maxsize=16)
def _get_application_folder(spark: SparkSession, shared_folder: str) -> str:
    return make_temporary_folder(spark, shared_folder)
