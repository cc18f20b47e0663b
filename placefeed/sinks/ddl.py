"""Helpers for building SQL DDL statements."""

from __future__ import annotations

import re

from placefeed.schema import STRING, TableLayout, fields_of

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
_DEFAULT_WIDTH = 1000


def validate_identifier(name: str) -> str:
    """Check that a table or database name is safe to interpolate into SQL, and return it."""
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(f"not a plain SQL name: {name!r}")
    return name


def quoted(name: str) -> str:
    """Quote `name` as a single Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_types(layout: TableLayout, units_per_character: int = 1) -> dict[str, str]:
    """Map each column to its SQL type in schema order, using `VARCHAR(n)` for strings."""
    return {
        name: (
            f"VARCHAR({layout.widths.get(name, _DEFAULT_WIDTH) * units_per_character})"
            if dtype == STRING
            else dtype.simpleString().upper()
        )
        for name, dtype in fields_of(layout.schema).items()
    }
