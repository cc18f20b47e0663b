"""Detection of high-volume accounts that can skew the metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_if, lit, percentile

from placefeed.functions.common import max_by_weight, all_not_null
from placefeed.functions.times import HOUR, period_index, seconds_between, utc_day
from placefeed.operators.posts import distinct_posts
from placefeed.operators.sequences import adjacent_pairs
from placefeed.sources.files import read_table
from placefeed.storage import materialize, materialize_with_metric


def profile_heavy_posters(archive: DataFrame, factor: float = 4) -> DataFrame:
    """Return posting statistics for accounts with at least `factor` times the mean post count."""
    has_author_and_time = all_not_null("author_id", "event_time")
    accounts, (total_posts, total_accounts) = materialize_with_metric(
        distinct_posts(archive, "author_id", "event_time", "source")
        .filter(has_author_and_time)
        .groupBy("author_id", "source")
        .count()
        .groupBy("author_id")
        .agg(
            F.sum("count").alias("posts"),
            max_by_weight("source", "count").alias("top_source"),
        ),
        array(coalesce(F.sum("posts"), lit(0)), count("*")),
    )
    is_heavy = col("posts") >= factor * total_posts / max(total_accounts, 1)
    heavy_accounts = materialize(accounts.filter(is_heavy))
    posts = distinct_posts(archive, "author_id", "event_time").filter(
        has_author_and_time
    )
    counts = posts.groupBy("author_id", "event_time").count()
    stats = _compute_posting_stats(
        materialize(counts.join(heavy_accounts, "author_id", "left_semi"))
    )
    return heavy_accounts.join(stats, "author_id").select(
        "author_id",
        "posts",
        (col("posts") / total_posts).alias("share"),
        "active_days",
        "median_gap",
        "top_source",
    )


def heavy_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accounts, often automated, with at least four times the mean post count."""
    return profile_heavy_posters(read_table(spark, data_dir, "post_archive"))


def _compute_posting_stats(posts_per_second: DataFrame) -> DataFrame:
    """Compute each account's `active_days` and exact `median_gap` from per-second post counts.

    The median is computed from a histogram. Gaps that sum to n seconds have fewer than
    sqrt(2n) + 1 distinct lengths, so the histogram stays small even for the busiest account.
    """
    time = col("event_time")
    pairs = adjacent_pairs(
        posts_per_second, ["author_id"], time, period_index(time, HOUR)
    )
    nonzero_gaps = pairs.select(
        "author_id",
        seconds_between("before", "after").alias("gap"),
        lit(1).alias("times"),
        (utc_day("before") != utc_day("after")).alias("new_day"),
    )
    zero_gaps = posts_per_second.select(
        "author_id", lit(0), col("count") - 1, lit(False)
    )
    histogram = (
        nonzero_gaps.union(zero_gaps)
        .groupBy("author_id", "gap")
        .agg(F.sum("times").alias("times"), count_if("new_day").alias("new_days"))
    )
    return histogram.groupBy("author_id").agg(
        (F.sum("new_days") + 1).alias("active_days"),
        percentile("gap", 0.5, col("times")).alias("median_gap"),
    )
