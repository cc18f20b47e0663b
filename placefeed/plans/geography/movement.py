"""Aggregate population mobility. Flows with too few authors are suppressed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, unix_date

from placefeed.defaults import MIN_AUTHORS
from placefeed.functions.common import max_by_weight, all_not_null
from placefeed.functions.times import MINUTE, period_index, week_start
from placefeed.operators.posts import distinct_posts
from placefeed.operators.sequences import adjacent_pairs
from placefeed.sources.files import read_table


def count_moves(archive: DataFrame, min_authors: int = MIN_AUTHORS) -> DataFrame:
    """Count moves and distinct authors per origin-destination pair.

    A move is two consecutive posts by the same author from different places.
    """
    columns = ["author_id", "country_code", "place_name", "event_time"]
    posts = distinct_posts(archive, *columns).filter(all_not_null(*columns))
    event = struct(
        "event_time", "id", struct("country_code", "place_name").alias("place")
    )
    transitions = adjacent_pairs(
        posts, ["author_id"], event, period_index("event_time", MINUTE)
    )
    return (
        transitions.filter(col("before.place") != col("after.place"))
        .groupBy(
            col("before.place.country_code").alias("from_code"),
            col("before.place.place_name").alias("from_place"),
            col("after.place.country_code").alias("to_code"),
            col("after.place.place_name").alias("to_place"),
        )
        .agg(count("*").alias("moves"), count_distinct("author_id").alias("authors"))
        .filter(col("authors") >= min_authors)
    )


def count_weekly_country_transitions(
    archive: DataFrame, min_authors: int = MIN_AUTHORS
) -> DataFrame:
    """Count authors by their most frequent posting country in each of two consecutive weeks.

    `share` is relative to all authors from the origin country, including those in suppressed rows.
    """
    columns = ["author_id", "country_code", "day"]
    primary_countries = (
        distinct_posts(archive, *columns)
        .filter(all_not_null(*columns))
        .groupBy("author_id", week_start("day").alias("week_start"), "country_code")
        .count()
        .groupBy("author_id", "week_start")
        .agg(max_by_weight("country_code", "count").alias("to_code"))
    )
    author_window = Window.partitionBy("author_id").orderBy(unix_date("week_start"))
    origin_total = F.sum("authors").over(Window.partitionBy("week_start", "from_code"))
    return (
        primary_countries.withColumn(
            "from_code", F.max("to_code").over(author_window.rangeBetween(-7, -7))
        )
        .filter(all_not_null("from_code"))
        .groupBy("week_start", "from_code", "to_code")
        .agg(count("*").alias("authors"))
        .withColumn("share", col("authors") / origin_total)
        .filter(col("authors") >= min_authors)
    )


def population_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return origin-destination flows with at least three authors."""
    return count_moves(read_table(spark, data_dir, "post_archive"))


def weekly_country_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count authors who keep or change their primary country week over week."""
    return count_weekly_country_transitions(read_table(spark, data_dir, "post_archive"))
