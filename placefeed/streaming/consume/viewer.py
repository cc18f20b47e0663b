"""Tail a topic as a consumer group for a fixed duration, then resume from its committed offsets.

`placefeed view` and `placefeed resume` run the two stages from a settings file.
"""

from __future__ import annotations

import time
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from placefeed import defaults
from placefeed.job import Job
from placefeed.operators.records import from_offsets, get_end_offsets, format_record
from placefeed.schema import INT, LONG, struct_type
from placefeed.sinks.batch_folders import BatchFolderSink
from placefeed.sinks.console import print_rows
from placefeed.sinks.folder_table import FolderTable
from placefeed.sources.topics import Topic, stored_topic
from placefeed.storage import cached
from placefeed.streaming.consume.subscriptions import (
    commit,
    delivered_records_sink,
    get_or_init_starting_offsets,
    group_offsets_table,
    resume_group,
    starting_offsets_table,
)
from placefeed.streaming.runner import for_each_batch

_LIVE_INTERVAL = "1 second"


def shown_records_sink(spark: SparkSession, job: Job) -> BatchFolderSink:
    """Return the sink for the partition and offset of each record printed by `view_topic`."""
    return BatchFolderSink(
        spark, job.path("shown"), struct_type(partition_no=INT, msg_offset=LONG)
    )


def view_topic(
    topic: Topic,
    group: str,
    positions: FolderTable,
    start: datetime,
    seconds: float,
    job: Job,
) -> None:
    """Join `group` at the latest offsets as of `start` and print new records for `seconds`.

    If the session ends in the future, the topic is tailed until then. On exit, including after an
    error, the group's progress through the printed records is committed to `positions`.
    """
    spark = positions.spark
    end_time = start + timedelta(seconds=seconds)
    start_offsets = get_or_init_starting_offsets(
        spark, job, lambda: topic.ends_at(spark, start)
    )
    is_live = end_time > datetime.now(UTC)
    end_offsets = {} if is_live else topic.ends_at(spark, end_time)
    records = topic.stream(spark, start_offsets).filter(
        lit(is_live) | ~from_offsets(end_offsets)
    )
    sink = shown_records_sink(spark, job)

    def print_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            print_rows(
                batch.orderBy("partition_no", "msg_offset").select("line"), header=False
            )
            sink.append(batch, batch_id)

    lines = records.select("partition_no", "msg_offset", format_record().alias("line"))
    query = for_each_batch(
        lines, print_batch, replace(job, interval=_LIVE_INTERVAL if is_live else None)
    )
    try:
        query.awaitTermination(
            max(end_time.timestamp() - time.time(), 1) if is_live else None
        )
        commit(positions, group, topic, end_offsets)
    finally:
        query.stop()
        commit(positions, group, topic, start_offsets | get_end_offsets(sink.read()))


def viewer_session(
    spark: SparkSession,
    data_dir: str,
    job: Job | None = None,
    start: datetime = datetime(2024, 3, 8, 12, tzinfo=UTC),
) -> DataFrame:
    """View the topic for 100 seconds, resume, and return offsets and counts per partition."""
    job = job or Job.new(spark)
    topic = stored_topic(data_dir)
    group = defaults.VIEWER_GROUP
    view_job = job.stage("view")
    resume_job = job.stage("resume")
    positions = group_offsets_table(spark, job)
    view_topic(topic, group, positions, start, defaults.VIEW_SECONDS, view_job)
    resume_group(
        spark, topic, positions.read(), group, resume_job, positions
    ).awaitTermination()

    def read_offsets(table: FolderTable, alias: str) -> DataFrame:
        return table.read().select("partition_no", col("next_offset").alias(alias))

    def count_by_partition(sink: BatchFolderSink, alias: str) -> DataFrame:
        return sink.read().groupBy("partition_no").agg(count("*").alias(alias))

    return (
        read_offsets(starting_offsets_table(spark, view_job), "start_offset")
        .join(
            read_offsets(starting_offsets_table(spark, resume_job), "committed_offset"),
            "partition_no",
        )
        .join(read_offsets(positions, "final_offset"), "partition_no", "right")
        .join(
            count_by_partition(shown_records_sink(spark, view_job), "shown"),
            "partition_no",
            "left",
        )
        .join(
            count_by_partition(delivered_records_sink(spark, resume_job), "resumed"),
            "partition_no",
            "left",
        )
        .fillna({"shown": 0, "resumed": 0})
    )
