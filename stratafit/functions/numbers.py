"""Strict numeric parsing. Invalid input becomes null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratafit.functions.sql import quoted

# Spark's built-in casts also accept 'NaN', '4f' and tabs, so validate against these patterns first.
# Eighteen digits always fit in a signed 64-bit integer.
ID_PATTERN = "[0-9]{1,18}"
INTEGER_PATTERN = "[+-]?[0-9]+"
DECIMAL_PATTERN = "[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"


def matches(expression: str, pattern: str) -> str:
    """Build a SQL predicate that matches the entire string against the pattern, ignoring surrounding spaces."""
    return rf"{expression} RLIKE r'\A *(?:{pattern}) *\z'"


def is_finite(*columns: str) -> Column:
    """Return true if none of the columns is null, NaN or infinite. The result is never null."""
    condition = " AND ".join(
        f"abs({quoted(column)}) < double('inf')" for column in columns
    )
    return F.expr(f"coalesce({condition}, false)")


def finite_or_null(column: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    value = f"double({quoted(column)})"
    return F.expr(f"CASE WHEN abs({value}) < double('inf') THEN {value} END")


def parse_id(column: str) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint, or return null."""
    quoted_col = quoted(column)
    return F.expr(
        f"CASE WHEN {matches(quoted_col, ID_PATTERN)} THEN try_cast({quoted_col} AS bigint) END"
    )


def parse_decimal(column: str) -> Column:
    """Parse a finite ASCII decimal with optional sign and exponent as a double, or return null."""
    quoted_col = quoted(column)
    value = f"CASE WHEN {matches(quoted_col, DECIMAL_PATTERN)} THEN try_cast({quoted_col} AS double) END"
    return F.expr(f"nullif(nullif({value}, double('inf')), double('-inf'))")
