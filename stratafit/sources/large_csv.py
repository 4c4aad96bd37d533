"""Parallel, line-based reader for CSV files that are too large for a single task.

Quoted fields may contain newlines, so a task cannot find record boundaries from its own lines alone.
A first pass counts the quotes in each input split to determine which splits start inside a quoted field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafit.functions.csv import parse_csv_fields, split_csv_records
from stratafit.operators.joins import lookup_join
from stratafit.sources.csv_files import BLOCK_RECORDS
from stratafit.storage.scratch import materialize

_LAST_BLOCK_NO = 2**31 - 1


def record_blocks_from_lines(
    lines: DataFrame, block_records: int = BLOCK_RECORDS
) -> DataFrame:
    """Group lines into record blocks in the same format as `split_into_record_blocks`.

    Each `line` has a `file_id`, a `section` (the input split read by one task) and a `position`
    within that section. A record may span sections, provided it is shorter than one section.
    """
    # Prepend a newline so that a mid-file byte-order mark is not mistaken for the file's leading BOM.
    block_text_sql = r"'\n' || array_join(sort_array(collect_list(struct(section_no, position, line))).line, '\n')"
    block_key = ["file_id", "home_section", "block_no"]
    blocks = materialize(
        _with_block_keys(lines, block_records)
        .groupBy(*block_key)
        .agg(F.expr(rf"{block_text_sql} || '\n' AS text"))
        .select(*block_key, split_csv_records("text").alias("records"))
        .selectExpr("*", "size(records) AS n_records")
    )
    # A block's offset is the record count of earlier sections plus that of earlier blocks in its own section.
    section_counts = blocks.groupBy("file_id", "home_section").agg(
        F.expr("sum(n_records) AS n")
    )
    section_offsets = section_counts.selectExpr(
        "* EXCEPT (n)",
        f"{_preceding_sum_sql('n', 'file_id', 'home_section')} AS n_earlier",
    )
    with_offsets = blocks.join(section_offsets, ["file_id", "home_section"]).selectExpr(
        "file_id",
        "records",
        f"n_earlier + {_preceding_sum_sql('n_records', 'file_id, home_section', 'block_no')} AS n_ahead",
    )
    headers = with_offsets.filter("n_ahead = 0 AND size(records) > 0").selectExpr(
        "file_id", "get(records, 0) AS header"
    )
    headers = materialize(headers.withColumn("header", parse_csv_fields("header")))
    records_per_file = section_counts.groupBy("file_id").agg(F.expr("sum(n) AS n"))
    return lookup_join(
        with_offsets, headers, "file_id", "inner", records_per_file
    ).selectExpr(
        "file_id",
        "header",
        "greatest(n_ahead, 1) AS first_no",
        "if(n_ahead = 0, slice(records, 2, size(records)), records) AS records",
    )


def _with_block_keys(lines: DataFrame, block_records: int) -> DataFrame:
    """Add `home_section` and `block_no` such that all lines of a record fall into the same block.

    A line starts a record if an even number of quotes precede it in its file. A section's last
    record gets a sentinel block number, so continuation lines in the next section can derive its key.
    """
    with_quote_counts = lines.selectExpr(
        "*", """length(line) - length(replace(line, '"')) AS n_quotes"""
    )
    sections = materialize(
        with_quote_counts.groupBy("file_id", "section")
        .agg(F.expr("sum(n_quotes) AS n_quotes"))
        .selectExpr(
            "* EXCEPT (n_quotes)",
            "row_number() OVER (PARTITION BY file_id ORDER BY section) AS section_no",
            f"{_preceding_sum_sql('n_quotes', 'file_id', 'section')} AS n_quotes_earlier",
        )
    )
    preceding_quotes_sql = f"n_quotes_earlier + {_preceding_sum_sql('n_quotes', 'file_id, section', 'position')}"
    section_window = "PARTITION BY file_id, section"
    return (
        with_quote_counts.join(sections, ["file_id", "section"])
        .selectExpr("*", f"int(({preceding_quotes_sql}) & 1 = 0) AS opens_record")
        .selectExpr(
            "*",
            f"sum(opens_record) OVER ({section_window} ORDER BY position) AS n_opened",
            f"sum(opens_record) OVER ({section_window}) AS n_in_section",
        )
        .selectExpr(
            "*",
            "if(n_opened = 0, section_no - 1, section_no) AS home_section",
            f"if(n_opened IN (0, n_in_section), {_LAST_BLOCK_NO}, n_opened div {block_records}) AS block_no",
        )
    )


def _preceding_sum_sql(value_col: str, partition_by: str, order_by: str) -> str:
    return f"(sum({value_col}) OVER (PARTITION BY {partition_by} ORDER BY {order_by}) - {value_col})"
