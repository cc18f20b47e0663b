"""Approximate metrics computed from bounded-size sketches.

Distinct accounts are counted with theta sketches. These support both union and intersection, are
exact for small groups, and are unaffected by row order or duplicates, so the archive does not
need to be deduplicated first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    unix_millis,
    when,
)

from placefeed.functions.common import all_not_null
from placefeed.functions.times import utc_day
from placefeed.job import Job
from placefeed.operators.posts import distinct_posts, select_posts
from placefeed.sources.files import read_table
from placefeed.storage import materialize, store

# A sketch keeps 2^15 hashes: at most 256 KiB, with a standard error of 0.55%.
SKETCH_BITS = 15
_PAIR_BLOCKS = 4


def sketch_authors(archive: DataFrame, *group_cols: str) -> DataFrame:
    """Build a theta `sketch` of the author ids in each group."""
    posts = select_posts(archive, "author_id", *group_cols).filter(
        all_not_null("author_id")
    )
    return posts.groupBy(*group_cols).agg(
        theta_sketch_agg("author_id", SKETCH_BITS).alias("sketch")
    )


def estimate_active_authors(daily_sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate each country's distinct authors per day and over a trailing window of `days`."""
    exploded = daily_sketches.withColumn(
        "age", explode(sequence(lit(0), lit(days - 1)))
    )
    daily_estimate = when(col("age") == 0, theta_sketch_estimate("sketch"))
    estimates = exploded.groupBy(
        "country_code", date_add("day", "age").alias("day")
    ).agg(
        F.max(daily_estimate).alias("day_authors"),
        theta_sketch_estimate(theta_union_agg("sketch", SKETCH_BITS)).alias(
            "week_authors"
        ),
    )
    return estimates.filter(all_not_null("day_authors"))


def estimate_overlaps(country_sketches: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of authors for each pair of countries.

    The pairwise matrix is built from one sketch per country code. The self-join is partitioned
    into blocks, so each task holds only the sketches for its own rows and columns.
    """

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return country_sketches.select(
            col("country_code").alias(f"code_{side}"),
            col("sketch").alias(f"sketch_{side}"),
            pmod(F.hash("country_code"), _PAIR_BLOCKS).alias(f"block_{side}"),
            explode(lit(list(range(_PAIR_BLOCKS)))).alias(f"block_{other_side}"),
        )

    pairs = (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), ["block_a", "block_b"])
        .filter("code_a < code_b")
    )
    union_size = theta_sketch_estimate(theta_union("sketch_a", "sketch_b", SKETCH_BITS))
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return pairs.select(
        "code_a",
        "code_b",
        union_size.alias("either_authors"),
        least(intersection_size, union_size).alias("shared_authors"),
    )


def estimate_delays(archive: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Compute the approximate p50, p95 and p99 and the maximum arrival delay per received day."""
    delay_ms = unix_millis("received_at") - unix_millis("event_time")
    quantiles = percentile_approx(delay_ms, [0.5, 0.95, 0.99], int(1 / rank_error))
    return (
        distinct_posts(archive, "received_at", "event_time")
        .filter(all_not_null("event_time"))
        .groupBy(utc_day("received_at").alias("received_day"))
        .agg(
            count("*").alias("posts"),
            quantiles[0].alias("p50_ms"),
            quantiles[1].alias("p95_ms"),
            quantiles[2].alias("p99_ms"),
            F.max(delay_ms).alias("max_ms"),
        )
    )


def approx_active_authors(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Store daily author sketches per country, and estimate daily and weekly active authors."""
    archive = read_table(spark, data_dir, "post_archive")
    sketches = sketch_authors(archive, "country_code", "day").filter(
        all_not_null("day")
    )
    return estimate_active_authors(
        store(sketches, (job or Job.new(spark)).path("daily_sketches"))
    )


def approx_country_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many accounts post from both countries of each pair."""
    archive = read_table(spark, data_dir, "post_archive")
    sketches = sketch_authors(archive, "country_code").filter(
        all_not_null("country_code")
    )
    return estimate_overlaps(materialize(sketches))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles, to help choose watermarks for streaming windows."""
    return estimate_delays(read_table(spark, data_dir, "post_archive"))
