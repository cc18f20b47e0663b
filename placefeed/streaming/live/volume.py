"""Streaming post counts by event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from placefeed.functions.common import all_not_null
from placefeed.functions.times import HOUR, MINUTE
from placefeed.job import Job
from placefeed.operators.posts import select_posts
from placefeed.schema import LONG, STRING, TIMESTAMP, TableLayout, by_day, struct_type
from placefeed.sinks.batch_folders import BatchFolderSink
from placefeed.sinks.folder_table import FolderTable
from placefeed.sources.files import stream_table
from placefeed.storage import cached
from placefeed.streaming.runner import for_each_batch
from placefeed.streaming.state import deduplicate_posts

WINDOW_COUNTS_LAYOUT = TableLayout(
    struct_type(
        window_start=TIMESTAMP, window_end=TIMESTAMP, country_code=STRING, posts=LONG
    ),
    key=("window_start", "country_code"),
    partition=by_day("window_start"),
)
HOURLY_ARRIVALS_LAYOUT = TableLayout(
    struct_type(hour_start=TIMESTAMP, on_time=LONG, late=LONG, last_received=TIMESTAMP),
    key=("hour_start",),
    partition=by_day("hour_start"),
)
LATE_POST_SCHEMA = struct_type(id=LONG, hour_start=TIMESTAMP, received_at=TIMESTAMP)


def count_in_windows(
    archive: DataFrame,
    counts_table: FolderTable,
    job: Job,
    window_duration: str = "1 hour",
    slide: str = "15 minutes",
    horizon: str | None = None,
) -> StreamingQuery:
    """Count posts per country and sliding window, upserting changed windows into `counts_table`.

    `horizon` is an optional watermark delay: windows that far behind the latest event time are
    finalized and evicted from state.
    """
    posts = select_posts(archive, "event_time", "country_code").filter(
        all_not_null("event_time")
    )
    window_counts = (
        deduplicate_posts(posts, horizon)
        .groupBy(window("event_time", window_duration, slide), "country_code")
        .agg(count("*").alias("posts"))
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
    )
    return for_each_batch(
        window_counts, lambda batch_df, _: counts_table.upsert(batch_df), job, "update"
    )


def count_arrivals(
    archive: DataFrame,
    counts_table: FolderTable,
    late_posts_sink: BatchFolderSink,
    job: Job,
    grace_seconds: int = 10 * MINUTE,
) -> StreamingQuery:
    """Count on-time and late posts per hour, and append the late ones to `late_posts_sink`.

    A post is late if it was received more than the grace period after its hour ended. Unlike a
    watermark, this depends only on the post, so a backfill gives the same result as the live run.
    """
    posts = select_posts(archive, "hour_start", "received_at").filter(
        all_not_null("hour_start")
    )
    cutoff = timestamp_seconds(unix_seconds("hour_start") + HOUR + grace_seconds)
    is_late = col("received_at") > cutoff
    # Every post counts towards its hourly total, under a null id. Late posts also get their own group.
    group_ids = when(is_late, array(lit(None), "id")).otherwise(array(lit(None)))
    totals = (
        deduplicate_posts(posts)
        .withColumn("id", explode(group_ids))
        .groupBy("hour_start", "id")
        .agg(
            count_if(~is_late).alias("on_time"),
            count_if(is_late).alias("late"),
            F.max("received_at").alias("last_received"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            late_posts = batch_df.filter(all_not_null("id")).withColumnRenamed(
                "last_received", "received_at"
            )
            late_posts_sink.append(late_posts, batch_id)
            counts_table.upsert(batch_df.filter(isnull("id")))

    return for_each_batch(
        totals, write_batch, job, "update", own_outputs=[late_posts_sink.path]
    )


def post_volume_stream(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Count posts per country in one-hour windows that slide every 15 minutes."""
    job = job or Job.new(spark)
    counts_table = FolderTable(spark, job.path("counts"), WINDOW_COUNTS_LAYOUT)
    count_in_windows(
        stream_table(spark, data_dir, "post_archive"), counts_table, job
    ).awaitTermination()
    return counts_table.read()


def late_posts_stream(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Count on-time and late posts per hour, with a ten-minute grace period after the hour ends."""
    job = job or Job.new(spark)
    counts_table = FolderTable(spark, job.path("counts"), HOURLY_ARRIVALS_LAYOUT)
    late_posts_sink = BatchFolderSink(spark, job.path("late_posts"), LATE_POST_SCHEMA)
    archive = stream_table(spark, data_dir, "post_archive")
    count_arrivals(archive, counts_table, late_posts_sink, job).awaitTermination()
    return counts_table.read()
