"""Helpers for quoting and escaping identifiers and literals in Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import count


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def format_identifiers(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def unique_column_name(base_name: str, existing_names: Iterable[str]) -> str:
    """Return a temporary column name that does not collide with `existing_names`, ignoring their case."""
    used_names = {name.lower() for name in existing_names}
    return next(
        name
        for prefix_length in count(1)
        if (name := "_" * prefix_length + base_name) not in used_names
    )


def text(value: str) -> str:
    """Format a string as an escaped SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def format_string_literals(values: Iterable[str]) -> str:
    """Format strings as a comma-separated list of SQL literals."""
    return ", ".join(map(text, values))


def double(value: float | None) -> str:
    """Format a number as a full-precision SQL double. Spark would parse a bare 0.1 as a decimal."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"
