"""Shared fixtures: a Spark session, an edge-case dataset and an empty dataset."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stratafit.session import build_session
from stratafit.sources.tables import SCHEMAS
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import append_data_file, make_table_like, sample_table, setting

SPARK_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "4",
    # Use UTC+14 to expose any accidental dependence on local time.
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Start a Spark session in a temporary folder so that its workers cannot import the library."""
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("local[4]", SPARK_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def without_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate large tables."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Create a data folder with the smallest sample tables plus edge-case rows and skewed keys."""
    folder = tmp_path_factory.mktemp("odd")
    for name in SCHEMAS:
        append_data_file(folder, name, sample_table(name))
        append_data_file(folder, name, make_table_like(name, EDGE_CASE_ROWS[name]))
    return folder


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Create a data folder in which every table is empty."""
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        append_data_file(folder, name, make_table_like(name, []))
    return folder
