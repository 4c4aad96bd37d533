"""File system operations that Spark has no API for, implemented with Hadoop to support any URI scheme."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def child(folder: str, name: str) -> str:
    """Join a folder path and an entry name."""
    return f"{str(folder).rstrip('/')}/{name}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_committed_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of subfolders with a `_SUCCESS` marker from a completed Spark write."""
    escaped_folder = re.sub(r"([*?\[\]{}\\])", r"\\\1", folder)
    file_system, pattern = _resolve_path(spark, child(escaped_folder, "*/_SUCCESS"))
    markers = file_system.globStatus(pattern) or []
    return [marker.getPath().getParent().getName() for marker in markers]


def rename(spark: SparkSession, folder: str, old_name: str, new_name: str) -> None:
    """Rename an entry within a folder. Raise `OSError` if the destination exists or the rename fails."""
    (file_system, old_path), (_, new_path) = (
        _resolve_path(spark, child(folder, name)) for name in (old_name, new_name)
    )
    if file_system.exists(new_path) or not file_system.rename(old_path, new_path):
        raise OSError(f"Could not rename {old_name} to {new_name} in {folder}.")


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named subfolder that is deleted when the application exits."""
    file_system, path = _create_unique_folder(spark, parent)
    file_system.deleteOnExit(path)
    return path.toString()


class ManagedFolder:
    """A uniquely named subfolder that this run creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str):
        self._file_system, self._location = _create_unique_folder(spark, parent)
        self.path: str = self._location.toString()

    def remove(self) -> None:
        """Delete the folder and its contents."""
        self._file_system.delete(self._location, True)


def _create_unique_folder(spark: SparkSession, parent: str):
    file_system, path = _resolve_path(
        spark, child(parent, f"stratafit-{uuid.uuid4().hex}")
    )
    file_system.mkdirs(path)
    return file_system, file_system.makeQualified(path)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
