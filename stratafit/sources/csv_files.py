"""Parse CSV files whose headers may differ from file to file.

Files are first split into *blocks*: rows with `file_id`, the parsed `header`, an array of
unparsed `records` and `first_no`, the number of the block's first record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratafit.functions.csv import parse_csv_fields, split_csv_records
from stratafit.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, matches
from stratafit.functions.sql import quoted, text, format_string_literals

BLOCK_RECORDS = 5_000

# CSV field values that are treated as missing.
MISSING_MARKERS = ("", "NA")

# Column types from narrowest to widest. A column has the widest type among its values.
_TYPES = ("empty", "integer", "double", "string")


def split_into_record_blocks(
    files: DataFrame, block_records: int = BLOCK_RECORDS
) -> DataFrame:
    """Split whole files, given as `file_id` and `csv_text`, into record blocks and repartition them.

    The task that reads a file only finds record boundaries. Fields are parsed after the
    shuffle, so even a single very large file is parsed across the whole cluster.
    """
    blocks_sql = f"""transform(
        sequence(0, (size(records) - 1) div {block_records}),
        block_no -> slice(records, int(2 + block_no * {block_records}), {block_records}))"""
    return (
        files.select(
            "file_id",
            _with_optimizer_barrier(split_csv_records("csv_text")).alias("records"),
        )
        .filter("size(records) > 0")
        .selectExpr("file_id", "get(records, 0) AS header", f"{blocks_sql} AS blocks")
        .withColumn("header", parse_csv_fields("header"))
        .selectExpr(
            "file_id", "header", "posexplode_outer(blocks) AS (block_no, records)"
        )
        .selectExpr(
            "file_id",
            "header",
            f"1 + block_no * {block_records}L AS first_no",
            "records",
        )
        .repartition("file_id", "first_no")
    )


def select_named_fields(blocks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns as strings from each record whose field count matches its header.

    Duplicate header names resolve to the first occurrence. Columns missing from a file are null.
    """
    indices_sql = ", ".join(
        f"int(array_position(header, {text(name)})) - 1" for name in columns
    )
    records = _parse_records(blocks.selectExpr("*", f"array({indices_sql}) AS places"))
    field_exprs = (
        f"get(fields, places[{i}]) AS {quoted(name)}" for i, name in enumerate(columns)
    )
    return records.filter("size(fields) = n_expected").selectExpr(
        "file_id", "record_no", *field_exprs
    )


def misshapen_records(blocks: DataFrame) -> DataFrame:
    """Return the malformed records whose field count differs from their header's."""
    malformed = _parse_records(blocks).filter("size(fields) <> n_expected")
    return malformed.selectExpr(
        "file_id",
        "record_no",
        "record",
        "size(fields) AS n_fields",
        "n_expected",
        "'field_count' AS reason",
    )


def infer_column_types(blocks: DataFrame) -> DataFrame:
    """Infer each file's column types from all records whose field count matches the header."""
    type_index_sql = f"""CASE
        WHEN trim(field) IN ({format_string_literals(MISSING_MARKERS)}) THEN 0
        WHEN {matches("field", INTEGER_PATTERN)} THEN 1
        WHEN {matches("field", DECIMAL_PATTERN)} THEN 2
        ELSE 3 END"""
    type_counts = (
        _parse_records(blocks)
        .filter("size(fields) = n_expected")
        .selectExpr("file_id", "posexplode(fields) AS (i, field)")
        .groupBy("file_id", "i", F.expr(f"{type_index_sql} AS type_no"))
        .count()
    )
    header_columns = blocks.filter("first_no = 1").selectExpr(
        "file_id",
        "posexplode(header) AS (i, column_name)",
        "0 AS type_no",
        "0L AS count",
    )
    return (
        header_columns.unionByName(type_counts, allowMissingColumns=True)
        .groupBy("file_id", F.expr("i + 1 AS column_no"))
        .agg(
            F.expr("max(column_name) AS column_name"),
            F.expr(
                f"array({format_string_literals(_TYPES)})[max(type_no)] AS inferred_type"
            ),
            F.expr("sum(count) AS n_records"),
            F.expr("sum(if(type_no = 0, count, 0)) AS n_missing"),
        )
    )


def _parse_records(blocks: DataFrame) -> DataFrame:
    """Explode blocks into records with `record_no`, parsed `fields` and the header's field count `n_expected`."""
    return (
        blocks.selectExpr("* EXCEPT (header)", "size(header) AS n_expected")
        .selectExpr("* EXCEPT (records)", "posexplode(records) AS (i, record)")
        .select(
            "*",
            F.expr("first_no + i AS record_no"),
            _with_optimizer_barrier(parse_csv_fields("record")).alias("fields"),
        )
    )


def _with_optimizer_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a no-op generator so predicate pushdown cannot copy it into filters."""
    return F.explode(F.array(expr))
