"""Extracts for inspecting topic records."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placefeed.functions.common import all_not_null
from placefeed.functions.times import post_time
from placefeed.operators.parsing import parse_posts
from placefeed.operators.records import format_record
from placefeed.sources.topics import Topic, stored_topic


def read_interval(
    spark: SparkSession, topic: Topic, start: datetime, seconds: float
) -> DataFrame:
    """Read the records sent in `[start, start + seconds)` as printable lines."""
    end = start + timedelta(seconds=seconds)
    records = topic.read(spark, since=start).filter(col("msg_time") < end)
    return records.select("partition_no", "msg_offset", format_record().alias("line"))


def extract_post_summaries(records: DataFrame) -> DataFrame:
    """Extract each post's event time, author, text and id. Invalid timestamps become null."""
    posts = parse_posts(
        records, "msg_value", ["id", "created_at", "user.screen_name", "text"]
    )
    return posts.filter(all_not_null("id")).select(
        post_time().alias("event_time"), "author.screen_name", "text", "id"
    )


def topic_interval(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 3, 8, 12, tzinfo=UTC),
    seconds: float = 100,
) -> DataFrame:
    """Return the topic's records in a short time interval as printable lines."""
    return read_interval(spark, stored_topic(data_dir), start, seconds)


def brief_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event time, screen name, text and id of each post on the topic."""
    return extract_post_summaries(stored_topic(data_dir).read(spark))
