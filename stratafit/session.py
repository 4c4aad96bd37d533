"""SparkSession setup and session-level utilities."""

from __future__ import annotations

import functools
import threading
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let Python workers reuse freed array memory; returning it to the OS halves NumPy's throughput.
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(32 * 2**20),
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(128 * 2**20),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Performance defaults, applied only to unset keys. They do not affect results.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs. If `master` is omitted, spark-submit provides it."""
    builder = SparkSession.builder.appName("stratafit")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_default_settings(spark, DEFAULT_SETTINGS)
    return spark


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of shuffle partitions needed to use the whole cluster."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(n_partitions, spark.sparkContext.defaultParallelism)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, based on its source files."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def count_non_empty_partitions(df: DataFrame) -> int:
    """Count the partitions that contain at least one row."""
    return df.select(F.spark_partition_id()).distinct().count()


def ensure_parallelism(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition by `partition_key` if the scan would leave at least half of the cores idle.

    Spark cannot split a Parquet row group. The check is skipped for inputs with a full split per core.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    if estimate_size_bytes(df) >= n_cores * spark._jconf.filesMaxPartitionBytes():
        return df
    return (
        df
        if 2 * count_non_empty_partitions(df) > n_cores
        else df.repartition(n_cores, partition_key)
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of parameters via Arrow, so Spark reads it without a Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to use otherwise idle cores, and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def lazy_once(step: Callable[[], Any]) -> Callable[[], Any]:
    """Return a thread-safe wrapper that runs `step` on first use and caches its result."""
    cached_step = functools.cache(step)
    lock = threading.Lock()

    def get_result() -> Any:
        with lock:
            return cached_step()

    return get_result
