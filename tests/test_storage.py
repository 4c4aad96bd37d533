"""Test output tables and scratch storage."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from stratafit.operators.totals import add_up
from stratafit.session import create_local_dataframe
from stratafit.storage import tables
from stratafit.storage.scratch import (
    SHARED_FOLDER_SETTING,
    IterationCheckpointer,
    materialize,
    materialized,
)
from stratafit.storage.tables import OutputFolder
from tests.support import assert_same_rows


def make_failing_df(spark):
    return spark.range(4).selectExpr("if(id = 3, raise_error('stopped'), id) AS id")


def test_overwrite_does_not_affect_existing_readers(spark, tmp_path):
    first_df = OutputFolder(spark, tmp_path).write("numbers", spark.range(3))
    OutputFolder(spark, tmp_path).write("numbers", spark.range(5, 7))
    assert_same_rows(OutputFolder(spark, tmp_path).read("numbers"), [(5,), (6,)])
    assert first_df.count() == 3


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    output.write("numbers", spark.range(1))
    with pytest.raises(PySparkException, match="stopped"):
        output.write("numbers", make_failing_df(spark))
    assert_same_rows(output.read("numbers"), [(0,)])


def test_add_batch_is_idempotent(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    output.table("numbers").add_batch(1, spark.range(1))
    with pytest.raises(PySparkException, match="stopped"):
        output.table("numbers").add_batch(2, make_failing_df(spark))
    for batch_id in (2, 2, 1):
        output.table("numbers").add_batch(batch_id, spark.range(7, 8))
    assert_same_rows(output.read("numbers"), [(0,), (7,)])


def test_compaction_preserves_merged_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "BATCHES_PER_COMPACTION", 2)

    def open_table():
        return OutputFolder(spark, tmp_path).table(
            "counts", merge=lambda df: add_up(df, "key")
        )

    for batch_id in range(1, 5):
        open_table().add_batch(
            batch_id,
            create_local_dataframe(
                spark, [("a", 1), (str(batch_id), 2)], "key string, n bigint"
            ),
        )
    assert_same_rows(
        open_table().read(), [("a", 4), ("1", 2), ("2", 2), ("3", 2), ("4", 2)]
    )
    assert (
        len({path.rsplit("/", 1)[0] for path in open_table().read().inputFiles()}) == 2
    )


def test_completed_stages_are_skipped_only_on_resume(spark, tmp_path):
    OutputFolder(spark, tmp_path).stage("numbers", lambda: spark.range(1))
    assert (
        OutputFolder(spark, tmp_path, resume=True)
        .stage("numbers", lambda: spark.range(2))
        .count()
        == 1
    )
    assert (
        OutputFolder(spark, tmp_path).stage("numbers", lambda: spark.range(3)).count()
        == 3
    )


def test_empty_partitioned_table_is_readable(spark, tmp_path):
    OutputFolder(spark, tmp_path).write(
        "none", spark.range(0).selectExpr("id", "'a' AS part"), ["part"]
    )
    assert OutputFolder(spark, tmp_path).read("none").columns == ["id", "part"]


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent"):
        OutputFolder(spark, tmp_path).read("absent")


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files
    assert all(shared_dir.removeprefix("file:") in path for path in files)


def test_materialized_deletes_temporary_files_on_exit(spark):
    with materialized(spark.range(3)) as df:
        files = [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.advance(spark.range(3))
    files = [Path(uri.removeprefix("file://")) for uri in first_df.inputFiles()]
    assert_same_rows(
        checkpointer.advance(first_df.selectExpr("id + 1 AS id")), [(1,), (2,), (3,)]
    )
    assert not any(file.exists() for file in files)


def test_parquet_readers_see_each_current_row_once(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    for batch_id in (1, 2):
        df = create_local_dataframe(spark, [("a", batch_id)], "key string, n bigint")
        output.write("replaced", df, partition_by=["key"])
        output.table("added").add_batch(batch_id, df)
        merged_table = output.table(
            "merged", merge=lambda batches_df: add_up(batches_df, "key")
        )
        merged_table.add_batch(batch_id, df)
        merged_table.publish()
    with pytest.raises(PySparkException, match="stopped"):
        output.table("added").add_batch(3, make_failing_df(spark))
    for name, expected in {
        "replaced": [("a", 2)],
        "added": [("a", 1), ("a", 2)],
        "merged": [("a", 3)],
    }.items():
        for actual in (
            spark.read.parquet(str(tmp_path / name)),
            pq.read_table(tmp_path / name),
            output.read(name),
        ):
            assert_same_rows(actual.select(["key", "n"]), expected)


def test_merges_only_keys_present_in_new_batches(spark, tmp_path, without_broadcast):
    def open_table():
        def merge(df):
            return add_up(df, "id").selectExpr("id", "n", "n_merges + 1 AS n_merges")

        return OutputFolder(spark, tmp_path).table("counts", merge, keys=["id"])

    open_table().add_batch(
        0, spark.range(1000).selectExpr("id", "1L AS n", "-1L AS n_merges")
    )
    open_table().add_batch(
        1, spark.range(998, 1001).selectExpr("id", "1L AS n", "-1L AS n_merges")
    )
    assert open_table().read().count() == 1001
    assert_same_rows(
        open_table().read().filter("n_merges > 0"),
        [(998, 2, 1), (999, 2, 1), (1000, 1, 1)],
    )
