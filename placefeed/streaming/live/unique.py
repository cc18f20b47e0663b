"""Deduplicate an at-least-once stream of posts for exactly-once output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placefeed.job import Job
from placefeed.operators.posts import select_posts
from placefeed.sources.files import stream_table
from placefeed.streaming.runner import run_to_files
from placefeed.streaming.state import deduplicate_posts


def unique_posts_stream(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Deduplicate posts, however far apart the duplicates arrive, and return the full output."""
    archive = stream_table(spark, data_dir, "post_archive")
    posts = select_posts(archive, "event_time", "received_at", "author_id", "text")
    return run_to_files(deduplicate_posts(posts), job or Job.new(spark), "posts")
