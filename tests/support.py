"""Test helpers for comparing results and building data directories."""

from __future__ import annotations

import io
import math
import os
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from stratafit.sources.tables import SCHEMAS


def sample_dir(scale: str = "sf0.001") -> str:
    """Return the sample data directory for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def sample_table(name: str, scale: str = "sf0.001") -> pa.Table:
    """Read a sample table as an Arrow table."""
    return pq.read_table(os.path.join(sample_dir(scale), f"{name}.parquet"))


def make_table_like(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows using the schema of the named sample table."""
    schema = sample_table(name).schema
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def append_data_file(data_dir: Path, name: str, rows: pa.Table) -> None:
    """Append rows to a table in the data directory as a new Parquet part file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_files(directory: Path, files: Mapping[str, str | bytes | None]) -> None:
    """Write files to a directory, creating an empty file where the content is None."""
    directory.mkdir(exist_ok=True)
    for name, content in files.items():
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content or b""
        )


@contextmanager
def stop_at(table: str, after_writing: bool = False) -> Iterator[None]:
    """Inject a failure at the first write to the given table and assert that the enclosed job raises it."""
    original_write = DataFrameWriter.parquet

    def write_or_fail(writer, path, *args, **kwargs):
        should_fail = Path(path).parents[1].name == table
        if after_writing or not should_fail:
            original_write(writer, path, *args, **kwargs)
        if should_fail:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(DataFrameWriter, "parquet", write_or_fail)
        yield


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every table that the enclosed job writes."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_and_write)
        yield plans


@contextmanager
def shuffled_bytes(spark: SparkSession) -> Iterator[list[int]]:
    """Capture the uncompressed size in bytes of every shuffle in the enclosed job's table writes."""
    shuffle_sizes = []
    original_write = DataFrameWriter.parquet

    def record_shuffle_sizes(node) -> None:
        if node.nodeName() == "Exchange":
            shuffle_sizes.append(node.metrics().apply("dataSize").value())
        for i in range(node.children().size()):
            record_shuffle_sizes(node.children().apply(i))

    def capture_and_write(writer, *args, **kwargs):
        execution = writer._df._jdf.queryExecution()
        execution.toRdd().count()
        record_shuffle_sizes(execution.executedPlan())
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, setting(
        spark, "spark.sql.adaptive.enabled", False
    ):
        patch.setattr(DataFrameWriter, "parquet", capture_and_write)
        yield shuffle_sizes


@contextmanager
def setting(spark: SparkSession, key: str, value) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def make_zip(
    members: Mapping[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory zip archive from the given members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def run_sql(
    sql: str, data_dir: str | Path | None = None, **tables: pa.Table
) -> pa.Table:
    """Run SQL in DuckDB against the tables in a data directory and any passed as keyword arguments."""
    with duckdb.connect() as conn:
        for name in SCHEMAS if data_dir else ():
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                conn.register(name, pq.read_table(path))
        for name, table in tables.items():
            conn.register(name, table)
        return conn.sql(sql).to_arrow_table()


def as_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable of rows to a list of tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, comparing floats within the tolerance and other values exactly."""
    actual_rows, expected_rows = (
        sorted(as_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same column names, types and rows."""
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{round(value, 6) + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
