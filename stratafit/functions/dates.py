"""UTC date expressions, computed from the Unix epoch so they are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratafit.functions.sql import quoted

SECONDS_PER_DAY = 86_400
MAX_EPOCH_SECONDS = 253_402_300_799


def epoch_date(column: str) -> Column:
    """Convert epoch seconds to a UTC date, or null outside 1970 to 9999 (e.g. for millisecond timestamps)."""
    seconds = quoted(column)
    return F.expr(
        f"CASE WHEN {seconds} BETWEEN 0 AND {MAX_EPOCH_SECONDS} "
        f"THEN date_from_unix_date(int({seconds} div {SECONDS_PER_DAY})) END"
    )


def epoch_year(column: str) -> Column:
    """Extract the UTC year from epoch seconds, or null outside 1970 to 9999."""
    return F.year(epoch_date(column))


def utc_month(column: str) -> Column:
    """Truncate a timestamp to the first day of its UTC month."""
    epoch_day = f"int(floor(unix_seconds({quoted(column)}) / {SECONDS_PER_DAY}))"
    return F.expr(f"trunc(date_from_unix_date({epoch_day}), 'month')")
