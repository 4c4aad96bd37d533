"""Column expressions for parsing CSV records and fields with RFC 4180 quoting.

Spark's CSV reader applies one header to all files and reports neither a record's position nor its
field count. These expressions preserve per-file headers, record positions and field counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratafit.functions.sql import quoted

# Possessive quantifiers keep matching linear and non-recursive, regardless of field length.
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n)|")++'
_FIELD_PATTERN = r'((?:[^",]++|"[^"]*+"|")*+),'
_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def split_csv_records(column: str) -> Column:
    """Split file contents into CSV records, dropping line terminators, empty lines and the byte-order mark."""
    content = F.regexp_replace(column, _BYTE_ORDER_MARK, "")
    return F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 0)


def parse_csv_fields(column: str) -> Column:
    """Parse a CSV record into an array of unquoted fields."""
    record = quoted(column)
    return F.expr(f"""
        CASE WHEN contains({record}, '"') THEN transform(
            regexp_extract_all({record} || ',', r'{_FIELD_PATTERN}', 1),
            field -> CASE WHEN field LIKE '"%"'
                          THEN replace(substr(field, 2, length(field) - 2), '""', '"')
                          ELSE field END)
        ELSE split({record}, ',') END
    """)
