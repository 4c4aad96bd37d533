"""Readers for folders of input files.

A file's id is the last number in its name: 12 for `export-12.zip`, and -12 for `export--12.zip`. A
name without a number gets a negative id derived from its hash. Extensions are case-insensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafit.sources.csv_files import split_into_record_blocks
from stratafit.sources.large_csv import record_blocks_from_lines
from stratafit.storage.scratch import materialize

# CSV files above this size are read line by line in parallel instead of by a single task.
MAX_WHOLE_CSV_BYTES = 64 * 2**20
CSV_BYTES_PER_TASK = 16 * 2**20
# Spark cannot hold a larger file in one row.
MAX_ZIP_BYTES = 2 * 10**9

_FILE_ID_SQL = r"""coalesce(
    try_cast(regexp_extract(file_name, r'((?:(?<=-)-)?[0-9]+)[^0-9]*\z', 1) AS bigint),
    -1 - shiftrightunsigned(xxhash64(file_name), 1))"""


def read_archive_folder(
    spark: SparkSession, folder: str, largest_bytes: int = MAX_ZIP_BYTES
) -> DataFrame:
    """Read one row per file: `archive_id`, `file_name`, `file_size`, `modified_at`, `zip_bytes` and `refusal`.

    Files that exceed `largest_bytes` or lack a `.zip` extension have null `zip_bytes` and a
    rejection reason in `refusal`. The content of other files is read only when a query needs it.
    """
    scan = spark.read.load(str(folder), "binaryFile")
    files = scan.selectExpr(
        f"{_decode_file_name_sql('_metadata.file_name')} AS file_name",
        *(
            "_metadata.file_size",
            "_metadata.file_modification_time AS modified_at",
            "content AS zip_bytes",
        ),
    )
    rejection_reason = F.expr(
        f"""CASE WHEN NOT endswith(lower(file_name), '.zip') THEN 'The name does not end in .zip'
                              WHEN file_size > {largest_bytes} THEN 'The file has over {largest_bytes} bytes' END"""
    )
    # Spark lists zero-byte files but returns no rows for them. Add them back, as they also count as failed inputs.
    empty_files = _list_file_names(scan).join(files, "file_name", "left_anti")
    empty_files = materialize(
        empty_files.selectExpr(
            "*", "0L AS file_size", "timestamp_seconds(0) AS modified_at"
        )
    )
    skipped = (
        files.drop("zip_bytes")
        .filter(rejection_reason.isNotNull())
        .unionByName(empty_files)
        .withColumn("refusal", rejection_reason)
    )
    all_files = files.filter(rejection_reason.isNull()).unionByName(
        skipped, allowMissingColumns=True
    )
    return all_files.selectExpr(f"{_FILE_ID_SQL} AS archive_id", "*")


def read_csv_folder(
    spark: SparkSession, folder: str, whole_bytes: int = MAX_WHOLE_CSV_BYTES
) -> DataFrame:
    """Read a folder's UTF-8 CSV files, of any size, into the record blocks used by `csv_files`."""

    def scan_files(file_format: str) -> DataFrame:
        scan = spark.read.load(
            str(folder), file_format, pathGlobFilter="*.[cC][sS][vV]", lineSep="\n"
        )
        with_metadata = scan.select("*", "_metadata.*").withColumn(
            "file_name", F.expr(_decode_file_name_sql("file_name"))
        )
        return with_metadata.selectExpr("*", f"{_FILE_ID_SQL} AS file_id")

    # Coalesce because Spark's open cost of several megabytes per file would create a task for every few small files.
    files = scan_files("binaryFile")
    n_cores = spark.sparkContext.defaultParallelism
    [(max_size, total_size, duplicate_id)] = (
        files.coalesce(n_cores)
        .groupBy("file_id")
        .agg(F.expr("max(file_size) AS size"), F.expr("count(*) AS n_files"))
        .selectExpr(
            "coalesce(max(size), 0)",
            "coalesce(sum(size), 0)",
            "min(file_id) FILTER (WHERE n_files > 1)",
        )
        .collect()
    )
    if duplicate_id is not None:
        raise ValueError(
            f"Several CSV files in {folder} have the number {duplicate_id}, which must identify one."
        )

    n_tasks = max(n_cores, total_size // CSV_BYTES_PER_TASK)
    small_files = files.filter(f"file_size <= {whole_bytes}").coalesce(n_tasks)
    blocks = split_into_record_blocks(
        small_files.selectExpr(
            "file_id", "make_valid_utf8(string(content)) AS csv_text"
        )
    )
    if max_size <= whole_bytes:
        return blocks
    lines = (
        scan_files("text")
        .filter(f"file_size > {whole_bytes}")
        .selectExpr(
            "file_id",
            "file_block_start AS section",
            "monotonically_increasing_id() AS position",
            "make_valid_utf8(value) AS line",
        )
    )
    return blocks.unionByName(record_blocks_from_lines(lines))


def read_line_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per LF-delimited line, with `file_name` and `raw_line`. Large files are read in parallel."""
    lines = spark.read.load(str(folder), "text", "raw_line string", lineSep="\n")
    return lines.selectExpr(
        f"{_decode_file_name_sql('_metadata.file_name')} AS file_name", "raw_line"
    )


def _decode_file_name_sql(name_sql: str) -> str:
    """Build SQL that URL-decodes a file name reported by Spark, preserving literal plus signs."""
    return f"url_decode(replace({name_sql}, '+', '%2B'))"


def _list_file_names(scan: DataFrame) -> DataFrame:
    """Return the `file_name` of each input file of a scan. The listing stays in the JVM, which already holds it."""
    spark = scan.sparkSession
    jvm = scan.sparkSession._jvm
    paths = jvm.org.apache.spark.sql.functions.lit(scan._jdf.inputFiles())
    input_files = spark.range(1, numPartitions=1).select(
        F.explode(Column(paths)).alias("path")
    )
    return input_files.selectExpr(
        _decode_file_name_sql("substring_index(path, '/', -1)") + " AS file_name"
    )
