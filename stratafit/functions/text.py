"""Column expressions for parsing delimited lines, titles and genre lists."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A release year: exactly four ASCII digits in parentheses.
TITLE_YEAR_PATTERN = r"\(([0-9]{4})\)"


def strip_trailing_cr(line: Column | str) -> Column:
    """Remove the single trailing carriage return left by a CRLF line ending."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fixed(
    line: Column | str, separator: str, names: Sequence[str]
) -> list[Column]:
    """Split a line into one column per name. The last holds the remainder; missing fields are empty strings."""
    fields = F.split(line, re.escape(separator), len(names))
    return [
        F.coalesce(F.get(fields, i), F.lit("")).alias(name)
        for i, name in enumerate(names)
    ]


def extract_title_year(title: Column | str) -> Column:
    """Extract the first parenthesized year from a title, or null if there is none."""
    return F.regexp_extract(title, TITLE_YEAR_PATTERN, 1).try_cast("int")


def split_distinct(column: Column | str, separator: str) -> Column:
    """Split a delimited string into distinct non-empty values, preserving case and whitespace."""
    return F.array_distinct(F.array_remove(F.split(column, re.escape(separator)), ""))
