"""Publish landed payloads that match a subscription filter to a topic.

`placefeed produce` runs `forward_lines` with a given destination, topic and bounding box or terms.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from placefeed import defaults
from placefeed.job import Job
from placefeed.operators.flattening import FLAT_PATHS
from placefeed.operators.parsing import parse_posts
from placefeed.operators.selection import (
    BOX_PATHS,
    TERM_PATHS,
    in_box,
    in_sample,
    matching_terms,
)
from placefeed.sources.files import TEXT_ORIGIN, assign_line_ids, stream_table
from placefeed.sources.topics import FolderTopic, Topic
from placefeed.streaming.runner import publish, publish_batches, run_to_files


def select_lines(
    lines: DataFrame, predicate: Column, field_paths: Iterable[str] = FLAT_PATHS
) -> DataFrame:
    """Filter feed lines by a payload predicate from `operators.selection`, without modifying them.

    Only `field_paths` are parsed, so they must include every field the predicate references.
    """
    return (
        parse_posts(lines, "payload", field_paths)
        .filter(predicate)
        .select(*lines.columns)
    )


def forward_lines(
    lines: DataFrame,
    predicate: Column,
    topic: Topic,
    job: Job,
    field_paths: Iterable[str] = FLAT_PATHS,
) -> StreamingQuery:
    """Publish each matching payload verbatim as a keyless message.

    The line id is used as the message offset. Lines from text files get ids in arrival order.
    """
    selected = select_lines(lines, predicate, field_paths)
    if TEXT_ORIGIN not in lines.columns:
        return publish(_lines_to_messages(selected), topic, job)
    return publish_batches(
        selected,
        lambda *batch_args: _lines_to_messages(assign_line_ids(*batch_args)),
        topic,
        job,
    )


def box_feed_to_topic(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Publish payloads with a point inside the home bounding box and return the messages."""
    return _forward_and_read(
        spark, data_dir, in_box(defaults.HOME_BBOX), BOX_PATHS, job
    )


def keyword_feed_to_topic(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Publish payloads that match the tracked keywords or hashtags and return the messages."""
    return _forward_and_read(
        spark, data_dir, matching_terms(defaults.TRACK_TERMS), TERM_PATHS, job
    )


def sample_posts(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Take a deterministic 10% sample of posts, keeping all duplicates of each sampled post."""
    posts = parse_posts(stream_table(spark, data_dir, "feed_lines"), "payload", ["id"])
    sample = posts.filter(in_sample(0.1, seed=42)).select("line_id", "id", "payload")
    return run_to_files(sample, job or Job.new(spark), "sample")


def _lines_to_messages(lines: DataFrame) -> DataFrame:
    return lines.select(
        "payload",
        lit(0).alias("partition_no"),
        col("line_id").alias("msg_offset"),
        col("received_at").alias("msg_time"),
    )


def _forward_and_read(
    spark: SparkSession,
    data_dir: str,
    predicate: Column,
    field_paths: Iterable[str],
    job: Job | None,
) -> DataFrame:
    job = job or Job.new(spark)
    lines = stream_table(spark, data_dir, "feed_lines")
    topic = FolderTopic(job.path("topic"))
    forward_lines(lines, predicate, topic, job, field_paths).awaitTermination()
    return topic.read(spark).select(
        "topic",
        col("msg_key").cast("string"),
        col("msg_value").cast("string").alias("payload"),
    )
