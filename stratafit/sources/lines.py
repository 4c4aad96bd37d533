"""Parse rating lines (`user::movie::rating::epoch seconds`) and catalogue lines (`movie::title::genres`).

The functions accept any DataFrame with a `raw_line` column and preserve its other columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratafit.functions.numbers import ID_PATTERN, matches, parse_id
from stratafit.functions.sql import unique_column_name
from stratafit.functions.text import split_fixed, strip_trailing_cr
from stratafit.storage.tables import ASIDE

# The line format and the rating scale.
SEPARATOR = "::"
RATING_PATTERN = "[0-9]+(?:[.][0-9]+)?"
MIN_RATING = 0.5
MAX_RATING = 5.0

_FIELD_TYPES = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "double",
    "rated_at": "bigint",
}
_FIELD_PATTERNS = (ID_PATTERN, ID_PATTERN, RATING_PATTERN, ID_PATTERN)
_LINE_PATTERN = (
    r"\A" + SEPARATOR.join(f" *+{pattern} *+" for pattern in _FIELD_PATTERNS) + r"\r?\z"
)
_FIELD_EXPRS = {
    name: f"try_cast(substring_index(substring_index(raw_line, '{SEPARATOR}', {field_no}), '{SEPARATOR}', -1) AS {dtype})"
    for field_no, (name, dtype) in enumerate(_FIELD_TYPES.items(), 1)
}
_RATING_RANGE_SQL = f"BETWEEN {MIN_RATING} AND {MAX_RATING}"

# Validate each line with a single regex match. Only the few invalid lines are split to find the rejection reason.
IS_VALID_LINE = f"coalesce(raw_line RLIKE r'{_LINE_PATTERN}' AND {_FIELD_EXPRS['rating']} {_RATING_RANGE_SQL}, false)"


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse the valid lines, replacing `raw_line` with `user_id`, `movie_id`, `rating` and `rated_at`."""
    field_exprs = (f"{expr} AS {name}" for name, expr in _FIELD_EXPRS.items())
    return lines.filter(IS_VALID_LINE).selectExpr("* EXCEPT (raw_line)", *field_exprs)


def validate_rating_lines(
    lines: DataFrame,
    passthrough_cols: Sequence[str] = (),
    is_rating_line: Column | bool = True,
) -> DataFrame:
    """Validate rating lines in a single pass, for writing with `Table.add_sifted` or `replace_sifted`.

    All rows retain `passthrough_cols`. Valid lines get their four parsed fields. For invalid lines
    and non-rating rows, the remaining input columns are packed into the `ASIDE` struct column.
    """
    is_valid_col = unique_column_name("is_good", lines.columns)
    return lines.withColumn(
        is_valid_col, F.lit(is_rating_line) & F.expr(IS_VALID_LINE)
    ).select(
        *passthrough_cols,
        *(
            F.expr(f"if({is_valid_col}, {expr}, NULL) AS {name}")
            for name, expr in _FIELD_EXPRS.items()
        ),
        F.when(F.col(is_valid_col), None)
        .otherwise(F.struct(lines.drop(*passthrough_cols).columns))
        .alias(ASIDE),
    )


def rejected_rating_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that `parse_rating_lines` rejects, with `n_fields` and `reason`."""
    return with_rejection_reason(lines.filter(f"NOT {IS_VALID_LINE}"))


def with_rejection_reason(invalid_lines: DataFrame) -> DataFrame:
    """Add `n_fields` and `reason`, the first failed check, to lines already known to be invalid."""
    reason_sql = f"""CASE
        WHEN fields IS NULL OR (size(fields) = 1 AND trim(fields[0]) = '') THEN 'blank'
        WHEN size(fields) <> 4 THEN 'field_count'
        WHEN NOT {matches("fields[0]", ID_PATTERN)} THEN 'bad_id'
        WHEN NOT {matches("fields[1]", ID_PATTERN)} THEN 'bad_id'
        WHEN NOT {matches("fields[2]", RATING_PATTERN)} THEN 'bad_rating'
        WHEN try_cast(fields[2] AS double) NOT {_RATING_RANGE_SQL} THEN 'off_scale'
        ELSE 'bad_time' END"""
    with_fields = invalid_lines.withColumn(
        "fields", F.split(strip_trailing_cr("raw_line"), SEPARATOR)
    )
    return with_fields.selectExpr(
        "* EXCEPT (fields)",
        "coalesce(array_size(fields), 0) AS n_fields",
        f"{reason_sql} AS reason",
    )


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Add `movie_id`, `title` and `genres` to every line. An unparseable id becomes null."""
    fields = split_fixed(
        strip_trailing_cr("raw_line"), SEPARATOR, ["movie_id", "title", "genres"]
    )
    return lines.select("*", *fields).withColumn("movie_id", parse_id("movie_id"))
