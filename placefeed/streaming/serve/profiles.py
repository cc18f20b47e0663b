"""Maintain the latest profile for each author."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from placefeed.functions.common import all_not_null
from placefeed.functions.times import post_time
from placefeed.job import Job
from placefeed.operators.parsing import parse_posts
from placefeed.operators.records import sent_order
from placefeed.schema import (
    BOOLEAN,
    LONG,
    STRING,
    TIMESTAMP,
    TableLayout,
    by_hash,
    struct_type,
)
from placefeed.sinks.folder_table import FolderTable
from placefeed.sinks.keyed import KeyedTable
from placefeed.sources.topics import stored_topic
from placefeed.streaming.runner import for_each_batch

_PROFILE_FIELDS = {"screen_name": STRING, "verified": BOOLEAN, "followers_count": LONG}
PROFILES_LAYOUT = TableLayout(
    struct_type(
        author_id=LONG,
        **_PROFILE_FIELDS,
        last_post_id=LONG,
        first_time=TIMESTAMP,
        last_time=TIMESTAMP,
    ),
    key=("author_id",),
    partition=by_hash("author_id"),
)


def latest_profiles(records: DataFrame) -> DataFrame:
    """Return the profile from each author's latest post, with their first and last post times.

    Posts are ordered by event time, so an old post that arrives late never overwrites a newer
    profile. Among duplicates of a post, the record sent last is used.
    """
    paths = [
        "id",
        "created_at",
        "user.id",
        *(f"user.{name}" for name in _PROFILE_FIELDS),
    ]
    posts = parse_posts(records, "msg_value", paths).withColumns(
        {
            "author_id": col("author.id"),
            "event_time": post_time(),
            "position": sent_order(),
        }
    )
    authors = (
        posts.filter(all_not_null("id", "author_id", "event_time"))
        .groupBy("author_id")
        .agg(
            F.max(struct("event_time", "id", "position", "author")).alias("latest"),
            F.min("event_time").alias("first_time"),
        )
    )
    return authors.select(
        "author_id",
        *(f"latest.author.{name}" for name in _PROFILE_FIELDS),
        col("latest.id").alias("last_post_id"),
        "first_time",
        col("latest.event_time").alias("last_time"),
    )


def upsert_profiles(records: DataFrame, table: KeyedTable, job: Job) -> StreamingQuery:
    """Upsert the profiles of the authors who posted in each micro-batch."""
    table.create()
    profiles = latest_profiles(records)
    return for_each_batch(
        profiles, lambda batch_df, _: table.upsert(batch_df), job, "update"
    )


def author_profile_upsert(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Upsert each author's latest profile from the topic into a table, and return the table."""
    job = job or Job.new(spark)
    table = FolderTable(spark, job.path("profiles"), PROFILES_LAYOUT)
    upsert_profiles(stored_topic(data_dir).stream(spark), table, job).awaitTermination()
    return table.read()
