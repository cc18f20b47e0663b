"""Detection of volume spikes and activity gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, coalesce, col, count, explode, lag, lit

from placefeed.functions.common import max_by_weight, all_not_null
from placefeed.functions.times import HOUR, period_index, seconds_between
from placefeed.operators.posts import distinct_posts
from placefeed.sources.files import read_table
from placefeed.storage import materialize_with_metric


def find_spikes(
    archive: DataFrame, factor: float = 3, baseline_hours: int = 24, min_posts: int = 5
) -> DataFrame:
    """Find hours when a country's volume reaches `factor` times its trailing mean, with the top tag.

    Empty hours count towards the mean. Hours too early in the data to have a full baseline are
    never flagged.
    """
    group_cols = ["country_code", "hour_start"]
    posts = distinct_posts(archive, *group_cols, "tags").filter(
        all_not_null(*group_cols)
    )
    # Append a null tag to every post so posts and tags are counted in a single pass.
    post_tags = posts.select(
        *group_cols, explode(array_append("tags", None)).alias("tag")
    )
    hourly_counts, first_hour = materialize_with_metric(
        post_tags.groupBy(*group_cols, "tag")
        .count()
        .groupBy(*group_cols)
        .agg(
            F.max("count").alias("posts"),
            max_by_weight("tag", "count").alias("top_tag"),
        )
        .withColumn("hour_no", period_index("hour_start", HOUR)),
        F.min("hour_no"),
    )
    window = (
        Window.partitionBy("country_code")
        .orderBy("hour_no")
        .rangeBetween(-baseline_hours, -1)
    )
    return (
        hourly_counts.withColumn(
            "earlier_posts", coalesce(F.sum("posts").over(window), lit(0))
        )
        .filter(col("hour_no") - baseline_hours >= lit(first_hour))
        .filter(col("posts") >= min_posts)
        .filter(col("posts") * baseline_hours >= col("earlier_posts") * factor)
        .withColumn("baseline", col("earlier_posts") / baseline_hours)
        .select(*group_cols, "posts", "baseline", "top_tag")
    )


def find_activity_gaps(
    archive: DataFrame,
    min_seconds: int = 12 * HOUR,
    factor: float = 4,
    min_posts: int = 10,
) -> DataFrame:
    """Find gaps between a place's posts of at least `min_seconds` and `factor` times its mean gap.

    No such gap fits inside a time bucket of `min_seconds`, so only the first and last timestamp
    of each bucket need sorting, regardless of the place's volume.
    """
    place_keys = ["country_code", "place_name"]
    posts = distinct_posts(archive, *place_keys, "event_time").filter(
        all_not_null(*place_keys, "event_time")
    )
    buckets = posts.groupBy(*place_keys, period_index("event_time", min_seconds)).agg(
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        count("*").alias("posts"),
    )
    place_window = Window.partitionBy(*place_keys)
    start = F.min("first_time").over(place_window)
    end = F.max("last_time").over(place_window)
    candidates = buckets.select(
        *place_keys,
        lag("last_time").over(place_window.orderBy("first_time")).alias("silent_from"),
        col("first_time").alias("silent_until"),
        seconds_between(start, end).alias("span"),
        (F.sum("posts").over(place_window) - 1).alias("gaps"),
    )
    gap = seconds_between("silent_from", "silent_until")
    num_gaps = col("gaps")
    span = col("span")
    is_anomaly = (
        (num_gaps + 1 >= min_posts)
        & (gap >= min_seconds)
        & (gap * num_gaps >= factor * span)
    )
    return (
        candidates.filter(is_anomaly)
        .withColumns({"gap_seconds": gap, "mean_gap": span / num_gaps})
        .drop("span", "gaps")
    )


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly volume spikes per country, with the top hashtag of each."""
    return find_spikes(read_table(spark, data_dir, "post_archive"))


def place_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods when a normally active place has no posts, which can indicate an outage."""
    return find_activity_gaps(read_table(spark, data_dir, "post_archive"))
