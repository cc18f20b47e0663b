"""Detect hashtag breakouts: when a hashtag reaches a threshold of distinct authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from placefeed.functions.common import all_not_null
from placefeed.job import Job
from placefeed.operators.posts import select_posts
from placefeed.schema import LONG, STRING, TIMESTAMP, TableLayout, by_hash, struct_type
from placefeed.sinks.folder_table import FolderTable
from placefeed.sources.files import stream_table
from placefeed.streaming.runner import for_each_batch
from placefeed.streaming.state import emit_summary_changes

BREAKOUTS_LAYOUT = TableLayout(
    struct_type(
        tag=STRING,
        first_time=TIMESTAMP,
        breakout_time=TIMESTAMP,
        seconds_to_breakout=LONG,
    ),
    key=("tag",),
    partition=by_hash("tag"),
)


def detect_breakouts(
    archive: DataFrame, breakouts_table: FolderTable, job: Job, min_authors: int = 5
) -> StreamingQuery:
    """Upsert a tag into `breakouts_table` once it reaches `min_authors` distinct authors.

    The row is updated if a late post moves the tag's timestamps earlier. State holds only the
    earliest `min_authors` authors per tag: any other author can enter that set only through a new
    post, which carries its own event time.
    """
    posts = select_posts(archive, "author_id", "event_time", "tags")
    tag_uses = posts.filter(all_not_null("author_id", "event_time")).select(
        explode("tags").alias("tag"),
        unix_seconds("event_time").alias("second"),
        "author_id",
    )

    def get_earliest_authors(uses: list[tuple]) -> list[tuple]:
        first_use_by_author = {
            author: second for second, author in sorted(uses, reverse=True)
        }
        return sorted(
            (second, author) for author, second in first_use_by_author.items()
        )[:min_authors]

    def get_breakout_times(earliest: list[tuple]) -> list[tuple]:
        return (
            [(earliest[0][0], earliest[-1][0])] if len(earliest) == min_authors else []
        )

    changes = emit_summary_changes(
        tag_uses, "tag", get_earliest_authors, get_breakout_times
    )
    breakouts = (
        changes.toDF("tag", "first", "last", "sign")
        .filter("sign > 0")
        .select(
            "tag",
            timestamp_seconds("first").alias("first_time"),
            timestamp_seconds("last").alias("breakout_time"),
            (col("last") - col("first")).alias("seconds_to_breakout"),
        )
    )
    return for_each_batch(
        breakouts, lambda batch_df, _: breakouts_table.upsert(batch_df), job
    )


def hashtag_breakouts_stream(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Return when each hashtag was first used and when it reached five distinct authors."""
    job = job or Job.new(spark)
    breakouts_table = FolderTable(spark, job.path("breakouts"), BREAKOUTS_LAYOUT)
    archive = stream_table(spark, data_dir, "post_archive")
    detect_breakouts(archive, breakouts_table, job).awaitTermination()
    return breakouts_table.read()
