"""Serving table audits: reconciliation, key collisions, filter coverage and truncation."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, create_map, lit, struct, when

from placefeed.defaults import HOME_COUNTRY
from placefeed.functions.common import all_not_null
from placefeed.functions.times import utc_day
from placefeed.operators.flattening import FLAT_PATHS, to_scalar_rows, to_serving_rows
from placefeed.operators.parsing import parse_country_payloads
from placefeed.operators.posts import (
    count_posts_and_authors,
    distinct_posts,
    with_share,
)
from placefeed.operators.ranking import first_per_key
from placefeed.operators.records import sent_order
from placefeed.operators.selection import in_country, with_profile_location
from placefeed.schema import SERVING_WIDTHS
from placefeed.sources.files import read_table
from placefeed.sources.topics import stored_topic

# Hashtags and coordinates are not compared, since earlier loaders formatted them differently.
COMPARED_COLUMNS = ("event_time", "screen_name", "text", "country", "location")


def reconcile(
    records: DataFrame, serving: DataFrame, country: str = HOME_COUNTRY
) -> DataFrame:
    """Compare a country's serving rows with the topic, flagging `missing`, `extra` or `differs`."""
    posts = parse_country_payloads(records, country, FLAT_PATHS)
    candidates = to_serving_rows(posts, "id", sent_order().alias("position"))
    values = struct(*COMPARED_COLUMNS)
    expected_rows = first_per_key(
        candidates.filter(all_not_null("id", "event_time")), ["id"], "position"
    )
    stored_rows = serving.filter(col("country_code") == country)
    joined = expected_rows.select("id", values.alias("expected")).join(
        stored_rows.select("id", values.alias("stored")), "id", "full"
    )

    expected = col("expected")
    stored = col("stored")
    status = (
        when(stored.isNull(), "missing")
        .when(expected.isNull(), "extra")
        .otherwise("differs")
    )
    mismatches = (
        when(~expected[name].eqNullSafe(stored[name]), name)
        for name in COMPARED_COLUMNS
    )
    return joined.filter(~expected.eqNullSafe(stored)).select(
        "id",
        status.alias("status"),
        when(all_not_null("expected", "stored"), concat_ws(",", *mismatches)).alias(
            "differing"
        ),
    )


def count_collisions(archive: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Count a country's posts kept and lost per day when keyed by event time in whole seconds."""
    posts = distinct_posts(archive.filter(in_country(country)), "event_time")
    counts_per_second = (
        posts.filter(all_not_null("event_time")).groupBy("event_time").count()
    )
    post_count = F.sum("count")
    key_count = count("*")
    return counts_per_second.groupBy(utc_day("event_time").alias("day")).agg(
        post_count.alias("posts"),
        key_count.alias("kept"),
        (post_count - key_count).alias("lost"),
        ((post_count - key_count) / post_count).alias("lost_share"),
        F.max("count").alias("peak"),
    )


def compare_filters(archive: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Count posts and authors by whether the tagged place and profile location match `country`."""
    posts = distinct_posts(
        archive,
        "author_id",
        in_country(country).eqNullSafe(True).alias("by_place"),
        with_profile_location(country).eqNullSafe(True).alias("by_profile"),
    )
    return with_share(count_posts_and_authors(posts, "by_place", "by_profile"))


def profile_column_widths(archive: DataFrame, coverage: float = 0.99) -> DataFrame:
    """Count truncated values and compute the required width for each serving column.

    `needed_width` is the smallest width that fits the `coverage` fraction of non-null values.
    """
    lengths = (
        to_scalar_rows(archive, "id")
        .filter(all_not_null("event_time"))
        .select("id", *(F.length(name).alias(name) for name in SERVING_WIDTHS))
    )
    histogram = (
        lengths.distinct()
        .unpivot("id", list(SERVING_WIDTHS), "column_name", "length")
        .filter(all_not_null("length"))
        .groupBy("column_name", "length")
        .count()
    )
    window = Window.partitionBy("column_name")
    cumulative_share = F.sum("count").over(window.orderBy("length")) / F.sum(
        "count"
    ).over(window)
    widths = create_map(*map(lit, chain(*SERVING_WIDTHS.items())))
    length = col("length")
    return (
        histogram.withColumns(
            {"covered": cumulative_share, "width": widths[col("column_name")]}
        )
        .groupBy("column_name", "width")
        .agg(
            F.sum("count").alias("filled"),
            F.sum(when(length > col("width"), col("count")).otherwise(0)).alias("cut"),
            F.min(when(col("covered") >= coverage, length)).alias("needed_width"),
            F.max(length).alias("longest"),
        )
    )


def serving_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home country's posts that differ between the serving table and the topic."""
    serving = read_table(spark, data_dir, "serving_by_id")
    return reconcile(stored_topic(data_dir).read(spark), serving)


def time_key_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts lost per day to collisions on the serving table's event time key."""
    return count_collisions(read_table(spark, data_dir, "post_archive"))


def location_filter_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the place and profile location filters for the home country."""
    return compare_filters(read_table(spark, data_dir, "post_archive"))


def width_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each serving column's truncation count and the width needed to fit 99% of values."""
    return profile_column_widths(read_table(spark, data_dir, "post_archive"))
