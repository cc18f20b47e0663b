"""Console sink for printing results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_join, col

from placefeed.sinks.ddl import quoted

_SEPARATOR = " | "


def print_rows(df: DataFrame, limit: int | None = None, header: bool = True) -> None:
    """Print rows without truncation, up to `limit` if set, fetching one partition at a time."""
    string_cols = (col(quoted(name)).cast("string") for name in df.columns)
    lines_df = df.select(array_join(array(*string_cols), _SEPARATOR, "NULL"))
    if header:
        print(_SEPARATOR.join(df.columns))
    for (line,) in (
        lines_df if limit is None else lines_df.limit(limit)
    ).toLocalIterator():
        print(line)
