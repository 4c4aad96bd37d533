"""Ingestion and validation of patient CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafit.functions.numbers import parse_decimal
from stratafit.functions.sql import format_string_literals
from stratafit.sources.csv_files import (
    MISSING_MARKERS,
    infer_column_types,
    misshapen_records,
    select_named_fields,
    split_into_record_blocks,
)
from stratafit.sources.folders import read_csv_folder
from stratafit.sources.tables import MEASUREMENTS, read_table
from stratafit.storage.scratch import cached
from stratafit.storage.tables import OutputFolder


def parse_patients(blocks: DataFrame) -> DataFrame:
    """Parse CSV blocks into typed records, matching columns by name and mapping `class` to `diagnosis`."""
    return select_named_fields(blocks, [*MEASUREMENTS, "class"]).select(
        "file_id",
        "record_no",
        *(parse_decimal(name).alias(name) for name in MEASUREMENTS),
        F.expr(
            f"CASE WHEN class NOT IN ({format_string_literals(MISSING_MARKERS)}) THEN class END AS diagnosis"
        ),
    )


def ingest_patients(folder: str, output: OutputFolder) -> DataFrame:
    """Write a folder's records to the `patients` table, quarantining those that do not match their header."""
    if output.is_finished("patients"):
        return output.read("patients")
    with cached(read_csv_folder(output.spark, folder)) as blocks:
        output.stage("misshapen_records", lambda: misshapen_records(blocks))
        return output.stage("patients", lambda: parse_patients(blocks))


def load_patient_files(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Load a folder of patient CSV files into one typed table, regardless of column order."""
    return ingest_patients(folder, OutputFolder(spark, output_dir))


def patient_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all its values to detect files that violate the schema."""
    return infer_column_types(
        split_into_record_blocks(read_table(spark, data_dir, "patient_files"))
    )
