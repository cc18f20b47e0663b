"""Start streaming queries. Every query is checkpointed so that it can resume after a stop."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from placefeed.filesystem import list_directory
from placefeed.job import Job
from placefeed.sources.topics import FolderTopic, Topic
from placefeed.storage import settings_where_unset

log = logging.getLogger(__name__)

# RocksDB keeps state on executor disk instead of the heap, changelog checkpointing uploads only
# changes on commit, and disabling row count tracking avoids a key lookup on every write.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Both sides of a join share one state store.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # This check guards against watermark drops in chained stateful operators. Ours use no watermark.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    job: Job,
    output_mode: str = "append",
    own_outputs: Iterable[str] = (),
) -> StreamingQuery:
    """Pass each micro-batch and its id to `handler`, and log the id.

    A batch interrupted by a failure is replayed after the restart, so `handler` must be
    idempotent. `own_outputs` lists the folders in which it detects replays by batch id.
    An exception in the handler terminates the query and is raised by `awaitTermination`.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        log.info("batch %d received by %s", batch_id, job.folder)
        handler(batch_df, batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start_query(stream.sparkSession, writer, job, own_outputs)


def append_files(
    stream: DataFrame, path: str, job: Job, *partition_by: str
) -> StreamingQuery:
    """Append a stream to a Parquet folder. Output is exactly-once when Spark reads from `path`."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return _start_query(stream.sparkSession, writer, job, [path])


def publish(messages: DataFrame, topic: Topic, job: Job) -> StreamingQuery:
    """Publish a stream of messages to a topic. A folder-backed topic supports only one producer."""
    return _start_query(
        messages.sparkSession, topic.writer(messages), job, _topic_folders(topic)
    )


def publish_batches(
    stream: DataFrame,
    to_messages: Callable[[DataFrame, int], DataFrame],
    topic: Topic,
    job: Job,
) -> StreamingQuery:
    """Like `publish`, for messages that must be built from a whole micro-batch and its id."""

    def send_batch(batch_df: DataFrame, batch_id: int) -> None:
        topic.send(to_messages(batch_df, batch_id), batch_id)

    return for_each_batch(stream, send_batch, job, own_outputs=_topic_folders(topic))


def run_to_files(stream: DataFrame, job: Job, name: str) -> DataFrame:
    """Append a stream to the job's output `name`, await termination and read the output back."""
    append_files(stream, job.path(name), job).awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(job.path(name))


def _topic_folders(topic: Topic) -> list[str]:
    return [topic.path] if isinstance(topic, FolderTopic) else []


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, job: Job, own_outputs: Iterable[str]
) -> StreamingQuery:
    checkpoint = job.path("checkpoint")
    for path in own_outputs:
        # A new job's batch ids start at 0, so another job's sink would skip them as replays.
        if not list_directory(spark, checkpoint) and list_directory(spark, path):
            raise FileExistsError(f"{path} was not written by the job in {job.folder}")
    trigger_options = (
        {"processingTime": job.interval} if job.interval else {"availableNow": True}
    )
    # A query copies the session config when it starts.
    with settings_where_unset(spark, _STATE_SETTINGS):
        return (
            writer.option("checkpointLocation", checkpoint)
            .trigger(**trigger_options)
            .start()
        )
