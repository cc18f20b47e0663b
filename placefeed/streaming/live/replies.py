"""Join replies to their parent posts within a time limit, regardless of arrival order."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, floor, sequence, unix_seconds

from placefeed.functions.common import all_not_null
from placefeed.functions.times import HOUR
from placefeed.job import Job
from placefeed.operators.posts import select_posts
from placefeed.sources.files import stream_table
from placefeed.streaming.runner import run_to_files
from placefeed.streaming.state import deduplicate_posts


def match_replies(
    archive: DataFrame, max_delay_seconds: int = HOUR, num_buckets: int = 4
) -> DataFrame:
    """Emit each reply-parent pair once, in the first micro-batch where both are available.

    Both sides are buffered in the state of a stream-stream join. The join key is the parent id
    and the reply's time bucket (`slot`), which reduces skew by spreading the replies to a viral
    post across tasks. The maximum delay spans `num_buckets` buckets, and each post is replicated
    to every bucket that its replies can fall in.
    """
    parent_id = col("in_reply_to_status_id").alias("parent_id")
    valid_posts = select_posts(archive, "author_id", "event_time", parent_id).filter(
        all_not_null("event_time")
    )
    posts = valid_posts.withColumn("second", unix_seconds("event_time"))
    time_bucket = floor(
        col("second") / max(math.ceil(max_delay_seconds / num_buckets), 1)
    )
    replies = deduplicate_posts(posts.filter(col("parent_id") != col("id")))
    parents = deduplicate_posts(posts.select("id", "author_id", "second")).select(
        explode(sequence(time_bucket, time_bucket + num_buckets)).alias("slot"),
        col("id").alias("parent_id"),
        col("author_id").alias("parent_author_id"),
        col("second").alias("parent_second"),
    )
    pairs = replies.withColumn("slot", time_bucket).join(parents, ["parent_id", "slot"])
    return pairs.select(
        col("id").alias("reply_id"),
        "parent_id",
        col("event_time").alias("reply_time"),
        (col("second") - col("parent_second")).alias("delay_seconds"),
        (col("author_id") == col("parent_author_id")).alias("same_author"),
    ).filter(col("delay_seconds").between(0, max_delay_seconds))


def reply_pairs_stream(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Return each reply posted within an hour of its parent, with the parent id and delay."""
    pairs = match_replies(stream_table(spark, data_dir, "post_archive"))
    return run_to_files(pairs, job or Job.new(spark), "pairs")
