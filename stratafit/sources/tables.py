"""Schemas and readers for the Parquet tables in a data folder, each a file or folder named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratafit.storage.files import child, exists

# The six spine measurements, in schema order.
MEASUREMENTS = (
    "pelvic_incidence",
    "pelvic_tilt",
    "lumbar_lordosis_angle",
    "sacral_slope",
    "pelvic_radius",
    "degree_spondylolisthesis",
)

_MEASUREMENT_SCHEMA = ", ".join(f"{name} double" for name in MEASUREMENTS)
_RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at bigint"

SCHEMAS = {
    "ratings": f"row_id bigint, {_RATING_SCHEMA}",
    "movies": "movie_id bigint, title string, genres string",
    "rating_feed": f"event_id bigint, {_RATING_SCHEMA}, arrived_at timestamp",
    "rating_archives": "archive_id bigint, file_name string, zip_bytes binary",
    "rating_lines": "line_id bigint, file_name string, raw_line string",
    "movie_lines": "line_id bigint, file_name string, raw_line string",
    "patients": f"patient_id bigint, {_MEASUREMENT_SCHEMA}, diagnosis string",
    "patient_files": "file_id bigint, file_name string, csv_text string",
    "patient_intake": f"intake_id bigint, {_MEASUREMENT_SCHEMA}, measured_at timestamp",
    "patient_readings": (
        "reading_id bigint, patient_id bigint, reader_id bigint, opinion string, read_at timestamp"
    ),
}

# Input bytes per cluster core in each micro-batch when a stream processes a backlog.
BATCH_BYTES_PER_CORE = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(child(data_dir, f"{name}.parquet"))


def fingerprint_tables(spark: SparkSession, data_dir: str, *names: str) -> str | None:
    """Hash the tables' file names, sizes and modification times without reading data; None if a table is missing."""
    paths = [child(data_dir, f"{name}.parquet") for name in names]
    if not all(exists(spark, path) for path in paths):
        return None
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    file_hash_sql = "xxhash64(substring_index(path, '/', -1), length, modificationTime)"
    return files.selectExpr(
        f"concat_ws(':', count(*), sum(CAST({file_hash_sql} AS decimal(20))))"
    ).first()[0]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a streaming file source with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **get_batch_limit_options(spark)
    )
    # A streaming path must be a folder or a glob; the braces make it a glob that also matches a single file.
    return reader.parquet(child(data_dir, f"{{{name}.parquet}}"))


def get_batch_limit_options(spark: SparkSession) -> dict[str, int]:
    """Return the reader option that scales a file stream's micro-batch size to the cluster."""
    return {
        "maxBytesPerTrigger": BATCH_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism
    }
