"""Flatten nested posts and conform them to the serving table schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    length,
    lit,
    struct,
    substring,
    when,
)

from placefeed.functions.common import with_optimizer_barrier
from placefeed.functions.geo import format_point, to_valid_point
from placefeed.functions.text import hashtags_text
from placefeed.functions.times import post_time
from placefeed.schema import SERVING_WIDTHS, post_column

# Maps each flat column to its source path in the payload, in serving table order.
FLAT_COLUMNS = {
    "event_time": "created_at",
    "screen_name": "user.screen_name",
    "text": "text",
    "hashtags": "entities.hashtags",
    "coordinates": "coordinates.coordinates",
    "country": "place.country",
    "country_code": "place.country_code",
    "location": "user.location",
}

# All payload paths required by flattening and by the filters in `selection`.
FLAT_PATHS = ("id", *FLAT_COLUMNS.values())


def flatten_posts(posts: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select `extra_columns`, then the eight flat columns with their original payload values."""
    flat_columns = []
    for name, path in FLAT_COLUMNS.items():
        parent, dot, child = path.partition(".")
        flat_columns.append(col(post_column(parent) + dot + child).alias(name))
    return posts.select(*extra_columns, *flat_columns)


def to_scalar_rows(posts: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Flatten posts, parse the timestamp and format both arrays as strings, without truncating."""
    return flatten_posts(posts, *extra_columns).withColumns(
        {
            "event_time": with_optimizer_barrier(post_time("event_time")),
            "hashtags": hashtags_text("hashtags.text"),
            "coordinates": format_point(to_valid_point("coordinates")),
        }
    )


def to_serving_rows(posts: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Apply `to_scalar_rows` and truncate values to the serving table's column widths."""
    return truncate_columns(to_scalar_rows(posts, *extra_columns))


def truncate_columns(
    df: DataFrame, widths: Mapping[str, int] = SERVING_WIDTHS
) -> DataFrame:
    """Truncate each column in `widths` to its width in code points."""
    return df.withColumns(
        {name: substring(name, 1, width) for name, width in widths.items()}
    )


def overlong_values(widths: Mapping[str, int] = SERVING_WIDTHS) -> Column:
    """Return a `(column_name, value_length, width)` struct for each value exceeding its width."""
    violations = (
        when(
            length(name) > width,
            struct(
                lit(name).alias("column_name"),
                length(name).alias("value_length"),
                lit(width).alias("width"),
            ),
        )
        for name, width in widths.items()
    )
    return array_compact(array(*violations))
