"""Consume a topic from a timestamp or from a consumer group's committed offsets.

Per-partition starting offsets are passed to the source, which skips earlier records.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from placefeed import defaults
from placefeed.job import Job
from placefeed.operators.parsing import parse_posts
from placefeed.operators.records import (
    PARTITION_KEYS,
    Offsets,
    committed_positions,
    from_offsets,
    get_end_offsets,
    collect_offsets,
    positions_at,
)
from placefeed.schema import INT, LONG, TABLES, TIMESTAMP, TableLayout, struct_type
from placefeed.sinks.batch_folders import BatchFolderSink
from placefeed.sinks.folder_table import FolderTable
from placefeed.sources.files import read_table
from placefeed.sources.topics import Topic, stored_topic
from placefeed.storage import cached
from placefeed.streaming.runner import for_each_batch

DELIVERED_RECORD_SCHEMA = struct_type(
    partition_no=INT, msg_offset=LONG, msg_time=TIMESTAMP, id=LONG
)
_STARTING_OFFSETS_LAYOUT = TableLayout(
    struct_type(partition_no=INT, next_offset=LONG), key=("partition_no",)
)
_SUBSCRIPTION_LAYOUT = TableLayout(struct_type(moment=TIMESTAMP), key=("moment",))
_COMMITS_LAYOUT = TableLayout(TABLES["offset_commits"], ("group_name", *PARTITION_KEYS))


def delivered_records_sink(spark: SparkSession, job: Job) -> BatchFolderSink:
    """Return the sink for each delivered record's partition, offset, time and post id, if any."""
    return BatchFolderSink(spark, job.path("delivered"), DELIVERED_RECORD_SCHEMA)


def starting_offsets_table(spark: SparkSession, job: Job) -> FolderTable:
    """Return the table of a subscription's starting offset (`next_offset`) per partition."""
    return FolderTable(spark, job.path("starts"), _STARTING_OFFSETS_LAYOUT)


def group_offsets_table(spark: SparkSession, job: Job) -> FolderTable:
    """Return the table of committed consumer group offsets that later runs can resume from."""
    return FolderTable(spark, job.path("positions"), _COMMITS_LAYOUT)


def get_or_init_starting_offsets(
    spark: SparkSession, job: Job, resolve_offsets: Callable[[], Offsets]
) -> Offsets:
    """Return the job's starting offsets, resolving and persisting them on the first run."""
    offsets_table = starting_offsets_table(spark, job)
    if not offsets_table.exists():
        offsets_table.create(_offsets_to_dataframe(spark, resolve_offsets()))
    return collect_offsets(offsets_table.read())


def committed_offsets(commits: DataFrame, group: str, topic: Topic) -> Offsets:
    """Return the group's committed offsets, omitting partitions with no commit."""
    group_commits = commits.filter(
        (col("group_name") == group) & (col("topic") == topic.name)
    )
    return collect_offsets(committed_positions(group_commits))


def commit(
    offsets_table: FolderTable, group: str, topic: Topic, offsets: Offsets
) -> None:
    """Commit `offsets` for a consumer group. Committed offsets never move backwards."""
    committed = committed_offsets(offsets_table.read(), group, topic)
    updates = {
        p: offset
        for p, offset in offsets.items()
        if p not in committed or offset > committed[p]
    }
    if updates:
        key_cols = {"group_name": lit(group), "topic": lit(topic.name)}
        rows = _offsets_to_dataframe(offsets_table.spark, updates).withColumns(key_cols)
        offsets_table.upsert(rows.withColumn("committed_at", lit(datetime.now(UTC))))


def subscribe_at(
    spark: SparkSession, topic: Topic, moment: datetime, job: Job
) -> StreamingQuery:
    """Consume the topic starting at the timestamp `moment`.

    Each partition starts at its first record sent at or after `moment` and is then read by offset,
    regardless of producer timestamps. A partition with no such record gets its starting offset
    when one arrives. The first run's start time and the starting offsets are persisted, so
    restarting with a later `moment` does not skip records.
    """
    moment = _get_or_init_start_time(spark, moment, job)

    def find_start_offsets(records: DataFrame) -> Offsets:
        return collect_offsets(positions_at(records, moment))

    start_offsets = get_or_init_starting_offsets(
        spark, job, lambda: find_start_offsets(topic.read(spark, since=moment))
    )
    sink = delivered_records_sink(spark, job)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            if new_offsets := find_start_offsets(
                batch.filter(~col("partition_no").isin(*start_offsets))
            ):
                starting_offsets_table(spark, job).upsert(
                    _offsets_to_dataframe(spark, new_offsets)
                )
                start_offsets.update(new_offsets)
            has_start_offset = col("partition_no").isin(*start_offsets)
            sink.append(
                batch.filter(has_start_offset & from_offsets(start_offsets)), batch_id
            )

    return for_each_batch(
        _extract_post_ids(topic.stream(spark, start_offsets)), write_batch, job
    )


def resume_group(
    spark: SparkSession,
    topic: Topic,
    commits: DataFrame,
    group: str,
    job: Job,
    offsets_table: FolderTable | None = None,
) -> StreamingQuery:
    """Resume a group from its committed offsets, committing to `offsets_table` after each batch.

    Partitions with no committed offset are read from the earliest offset.
    """
    sink, offsets_table = delivered_records_sink(
        spark, job
    ), offsets_table or group_offsets_table(spark, job)
    start_offsets = get_or_init_starting_offsets(
        spark, job, lambda: committed_offsets(commits, group, topic)
    )
    commit(offsets_table, group, topic, start_offsets)

    def write_and_commit_batch(batch: DataFrame, batch_id: int) -> None:
        commit(
            offsets_table, group, topic, get_end_offsets(sink.append(batch, batch_id))
        )

    return for_each_batch(
        _extract_post_ids(topic.stream(spark, start_offsets)),
        write_and_commit_batch,
        job,
    )


def start_at_latest(
    spark: SparkSession,
    data_dir: str,
    job: Job | None = None,
    moment: datetime = datetime(2024, 3, 11, tzinfo=UTC),
) -> DataFrame:
    """Subscribe at the latest offsets as of `moment` and return the delivered records."""
    job = job or Job.new(spark)
    subscribe_at(spark, stored_topic(data_dir), moment, job).awaitTermination()
    return delivered_records_sink(spark, job).read().drop("batch_id")


def resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    job: Job | None = None,
    group: str = defaults.CONSUMER_GROUP,
) -> DataFrame:
    """Resume a stopped consumer group and return the records delivered as it catches up."""
    job = job or Job.new(spark)
    commits = read_table(spark, data_dir, "offset_commits")
    resume_group(spark, stored_topic(data_dir), commits, group, job).awaitTermination()
    return delivered_records_sink(spark, job).read().drop("batch_id")


def _get_or_init_start_time(
    spark: SparkSession, moment: datetime, job: Job
) -> datetime:
    subscription = FolderTable(spark, job.path("subscription"), _SUBSCRIPTION_LAYOUT)
    subscription.create(
        spark.range(1, numPartitions=1).select(lit(moment).alias("moment"))
    )
    return subscription.read().toArrow()["moment"][0].as_py()


def _extract_post_ids(records: DataFrame) -> DataFrame:
    return parse_posts(records, "msg_value", ["id"]).select(
        *DELIVERED_RECORD_SCHEMA.fieldNames()
    )


def _offsets_to_dataframe(spark: SparkSession, offsets: Offsets) -> DataFrame:
    columns = pa.array(offsets.keys(), pa.int32()), pa.array(
        offsets.values(), pa.int64()
    )
    return spark.createDataFrame(
        pa.table(list(columns), _STARTING_OFFSETS_LAYOUT.columns)
    )
