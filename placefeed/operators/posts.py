"""Select and deduplicate archived posts, with the derived columns shared across analyses.

The archive has at-least-once write semantics, so rows with the same id are exact duplicates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    lower,
)

from placefeed.functions.common import with_optimizer_barrier, all_not_null
from placefeed.functions.geo import to_valid_point
from placefeed.functions.text import HASHTAG_TEXTS, tag_set
from placefeed.functions.times import post_time, utc_day, utc_hour
from placefeed.storage import materialize, materialize_with_metric

_DERIVED_COLUMNS: dict[str, Callable[[], Column]] = {
    "event_time": post_time,
    "day": lambda: utc_day(post_time()),
    "hour_start": lambda: utc_hour(post_time()),
    "country_code": lambda: col("place.country_code"),
    "place_name": lambda: col("place.full_name"),
    "lon": lambda: to_valid_point()["lon"],
    "lat": lambda: to_valid_point()["lat"],
    "tags": tag_set,
    "lang": lambda: coalesce("lang", lit("und")),
}
_PARSED_TIME_COLUMNS = ("event_time", "day", "hour_start")


def select_posts(archive: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `id` and the given columns from every archive row.

    Derived columns can also be selected by name: `event_time`, `day` and `hour_start` for the valid
    posting time in UTC, `country_code` and `place_name` for the place, `lon` and `lat` for the
    valid point, and `tags` for the set of hashtags. A null `lang` defaults to `und`.
    """
    posts = archive.select("id", *map(_resolve_column, columns))
    # Use a separate projection: sharing one with a generator would prevent nested column pruning.
    for name in columns:
        if isinstance(name, str) and name in _PARSED_TIME_COLUMNS:
            posts = posts.withColumn(name, with_optimizer_barrier(col(name)))
    return posts


def distinct_posts(archive: DataFrame, *columns: Column | str) -> DataFrame:
    """Apply `select_posts` and deduplicate the result.

    Only the selected columns are shuffled, and duplicates within a partition are removed first.
    """
    return select_posts(archive, *columns).distinct()


def weighted_posts(archive: DataFrame, *columns: str) -> DataFrame:
    """Apply `select_posts` and add a `weight` that sums to 1 over the rows of each post.

    Every row has weight 1, and each duplicated post gets an extra row with an offsetting weight.
    Duplicates are detected by id alone, so the columns of all other posts need no grouping.
    """
    posts = select_posts(archive, *columns)
    duplicate_ids = materialize(
        archive.groupBy("id").count().filter("count > 1").select("id")
    )
    corrections = (
        posts.join(duplicate_ids, "id", "left_semi")
        .groupBy(*posts.columns)
        .agg(1 - count("*"))
    )
    return posts.withColumn("weight", lit(1).cast("long")).union(corrections)


def explode_tags(archive: DataFrame, *columns: str) -> DataFrame:
    """Return one row per post and distinct lowercased `tag`, with the given post columns."""
    posts = select_posts(archive, *columns, col(HASHTAG_TEXTS).alias("written"))
    tags = posts.withColumn("tag", explode("written")).filter(all_not_null("tag"))
    return tags.select("id", *columns, lower("tag").alias("tag")).distinct()


def count_posts_and_authors(posts: DataFrame, *keys: Column | str) -> DataFrame:
    """Count each group's rows as `posts` and distinct non-null `author_id` values as `authors`.

    Spark aggregates by group and author first, so a skewed group is spread across all tasks.
    """
    return posts.groupBy(*keys).agg(
        count("*").alias("posts"), count_distinct("author_id").alias("authors")
    )


def with_share(groups: DataFrame) -> DataFrame:
    """Add each group's `share` of total `posts` without recomputing the groups."""
    groups, total = materialize_with_metric(groups, F.sum("posts"))
    return groups.withColumn("share", col("posts") / lit(total))


def _resolve_column(column: Column | str) -> Column | str:
    if isinstance(column, str) and column in _DERIVED_COLUMNS:
        return _DERIVED_COLUMNS[column]().alias(column)
    return column
