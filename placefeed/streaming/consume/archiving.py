"""Load topic records into the typed post archive for downstream analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from placefeed.functions.common import all_not_null
from placefeed.job import Job
from placefeed.operators.parsing import parse_posts
from placefeed.schema import TABLES
from placefeed.sources.files import read_table, table_path
from placefeed.sources.topics import stored_topic
from placefeed.streaming.runner import append_files
from placefeed.streaming.state import deduplicate_keep_first


def archive_topic(records: DataFrame, path: str, job: Job) -> StreamingQuery:
    """Deduplicate posts by id and append them to `path` with the full `post_archive` schema.

    Downstream analyses assume rows with the same id are identical, but a redelivered post may have
    changed. Only the first record appended to the topic is kept, with ties broken by earliest send
    time. Micro-batches follow the same order, so batch boundaries do not affect the result.
    """
    order_cols = {
        "appended": unix_micros("appended_at"),
        "sent": unix_micros("msg_time"),
        "partition_no": col("partition_no"),
        "msg_offset": col("msg_offset"),
    }
    parsed = (
        parse_posts(records, "msg_value", ["id"])
        .filter(all_not_null("id"))
        .withColumns(order_cols)
    )
    deduplicated = deduplicate_keep_first(
        parsed.select("id", "msg_value", *order_cols), "id", list(order_cols)
    )
    posts = parse_posts(deduplicated, "msg_value").withColumns(
        {"author_id": col("author.id"), "received_at": timestamp_micros("sent")}
    )
    return append_files(posts.select(*TABLES["post_archive"].fieldNames()), path, job)


def topic_to_archive(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Archive the topic's posts in the job directory and return the archive."""
    job = job or Job.new(spark)
    records = stored_topic(data_dir).stream(spark)
    archive_topic(
        records, table_path(job.folder, "post_archive"), job
    ).awaitTermination()
    return read_table(spark, job.folder, "post_archive")
