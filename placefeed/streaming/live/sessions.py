"""Sessionize each author's posts by inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from placefeed.functions.common import all_not_null
from placefeed.functions.times import MINUTE
from placefeed.job import Job
from placefeed.operators.posts import select_posts
from placefeed.operators.ranking import first_per_key
from placefeed.schema import LONG, TIMESTAMP, TableLayout, by_day, struct_type
from placefeed.sinks.folder_table import FolderTable
from placefeed.sources.files import stream_table
from placefeed.streaming.runner import for_each_batch
from placefeed.streaming.state import emit_summary_changes, deduplicate_posts

SESSIONS_LAYOUT = TableLayout(
    struct_type(
        author_id=LONG,
        session_start=TIMESTAMP,
        session_end=TIMESTAMP,
        posts=LONG,
        replies=LONG,
    ),
    key=("author_id", "session_start"),
    partition=by_day("session_start"),
)


def track_sessions(
    archive: DataFrame,
    sessions_table: FolderTable,
    job: Job,
    gap_seconds: int = 30 * MINUTE,
) -> StreamingQuery:
    """Upsert all sessions, including open ones, into `sessions_table`.

    A session ends after more than `gap_seconds` of inactivity. A late post can extend a session
    backwards or merge two, so all of an author's sessions stay in state, and only changed ones are
    written. Spark's `session_window` would have to either drop such posts or re-emit all sessions.
    """
    is_reply = all_not_null("in_reply_to_status_id").alias("replies")
    posts = select_posts(archive, "author_id", "event_time", is_reply)
    epoch_seconds = unix_seconds("event_time")
    intervals = deduplicate_posts(
        posts.filter(all_not_null("author_id", "event_time"))
    ).select(
        "author_id",
        epoch_seconds.alias("start"),
        epoch_seconds.alias("end"),
        lit(1).alias("posts"),
        "replies",
    )

    def merge_sessions(sessions: list[tuple]) -> list[tuple]:
        merged: list[tuple] = []
        for start, end, posts, replies in sorted(sessions):
            if merged and start - merged[-1][1] <= gap_seconds:
                start, prev_end, prev_posts, prev_replies = merged.pop()
                end = max(end, prev_end)
                posts = posts + prev_posts
                replies = replies + prev_replies
            merged.append((start, end, posts, replies))
        return merged

    def write_batch(batch_df: DataFrame, _: int) -> None:
        # A session has at most two changes, so deduplicating before the shuffle is not worth a sort.
        latest_changes = first_per_key(
            batch_df.repartition(*SESSIONS_LAYOUT.key),
            SESSIONS_LAYOUT.key,
            desc("sign"),
        )
        sessions_table.upsert(latest_changes, remove_where=col("sign") < 0)

    time_cols = {
        f"session_{name}": timestamp_seconds(name) for name in ("start", "end")
    }
    changes = emit_summary_changes(intervals, "author_id", merge_sessions).withColumns(
        time_cols
    )
    return for_each_batch(changes, write_batch, job)


def author_sessions_stream(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Return each author's sessions, using a thirty-minute inactivity gap."""
    job = job or Job.new(spark)
    sessions_table = FolderTable(spark, job.path("sessions"), SESSIONS_LAYOUT)
    track_sessions(
        stream_table(spark, data_dir, "post_archive"), sessions_table, job
    ).awaitTermination()
    return sessions_table.read()
