"""Topic sources and sinks, backed by Kafka or by a Parquet directory that emulates it.

Both implementations return the `topic_records` columns plus `origin_offset` and `appended_at`, so
jobs are independent of the backend. Both accept messages as rows of `payload` and its source
metadata: `partition_no`, `msg_offset` and `msg_time`. The published `msg_offset` is read back as
`origin_offset`, which lets consumers restore the ordering that parallel writers do not preserve.
`appended_at` is the file modification time for Parquet, or the record timestamp for Kafka.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from placefeed import defaults
from placefeed.operators.records import Offsets, from_offsets
from placefeed.schema import LONG, TABLES, fields_of, struct_type
from placefeed.sinks.batch_folders import BatchFolderSink
from placefeed.sources.files import read_parquet, stream_parquet, table_path

_ORIGIN_HEADER = "origin_offset"
_RECORD_SCHEMA = TABLES["topic_records"]
# The connector's sentinel for the earliest offset, and the Kafka client's raw byte deserializer.
_EARLIEST_OFFSET = -2
_BYTE_ARRAY_DESERIALIZER = "org.apache.kafka.common.serialization.ByteArrayDeserializer"


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet directory, with exactly-once publishing."""

    path: str
    name: str = defaults.TOPIC
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, since: datetime | None = None) -> DataFrame:
        """Batch-read the stored records, optionally only those sent at or after `since`."""
        records = self._own(read_parquet(spark, self.path, _RECORD_SCHEMA))
        return records if since is None else records.filter(col("msg_time") >= since)

    def stream(self, spark: SparkSession, starts: Offsets | None = None) -> DataFrame:
        """Stream each partition from its offset in `starts`, defaulting to the earliest."""
        # `send` writes one subdirectory per batch. A stream needs that partition column up front.
        schema = struct_type(**fields_of(_RECORD_SCHEMA), batch_id=LONG)
        records = self._own(
            stream_parquet(spark, self.path, schema, self.files_per_batch)
        )
        return records.filter(from_offsets(starts or {}))

    def ends_at(self, spark: SparkSession, timestamp: datetime) -> Offsets:
        """Return each partition's first offset at or after `timestamp`, or else its end offset."""
        offset_at_time = F.min(when(col("msg_time") >= timestamp, col("msg_offset")))
        end_offset = coalesce(offset_at_time, F.max("msg_offset") + 1)
        return dict(self.read(spark).groupBy("partition_no").agg(end_offset).collect())

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends keyless records, preserving partition and offset."""
        return (
            self._records(messages)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def send(self, messages: DataFrame, batch_id: int) -> None:
        """Publish one micro-batch. This is the batch equivalent of `writer`."""
        sink = BatchFolderSink(messages.sparkSession, self.path, _RECORD_SCHEMA)
        sink.append(self._records(messages), batch_id)

    def _records(self, messages: DataFrame) -> DataFrame:
        return messages.select(
            lit(None).cast("binary").alias("msg_key"),
            col("payload").cast("binary").alias("msg_value"),
            lit(self.name).alias("topic"),
            "partition_no",
            "msg_offset",
            "msg_time",
            lit(0).alias("msg_time_type"),
        )

    def _own(self, records: DataFrame) -> DataFrame:
        return records.filter(col("topic") == self.name).select(
            *_RECORD_SCHEMA.fieldNames(),
            col("msg_offset").alias("origin_offset"),
            col("_metadata.file_modification_time").alias("appended_at"),
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, accessed through Spark's `spark-sql-kafka-0-10` connector.

    Publishing is at-least-once: an interrupted micro-batch is retried. The serving jobs
    deduplicate the resulting records by key.
    """

    servers: str
    name: str = defaults.TOPIC
    group: str = defaults.CONSUMER_GROUP
    starting_offsets: str = "earliest"
    records_per_batch: int = 10_000_000
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, since: datetime | None = None) -> DataFrame:
        """Batch-read the retained records, optionally only those sent at or after `since`."""
        options = self.read_options(spark.sparkContext.defaultParallelism, since)
        records = from_kafka(spark.read.format("kafka").options(**options).load())
        return records if since is None else records.filter(col("msg_time") >= since)

    def stream(self, spark: SparkSession, starts: Offsets | None = None) -> DataFrame:
        """Stream records from `starts` if given, otherwise from `starting_offsets`.

        Partitions missing from `starts` are read from the earliest offset. A restarted job resumes
        from its checkpoint.
        """
        if starts is not None:
            starts = {
                partition: starts.get(partition, _EARLIEST_OFFSET)
                for partition in self.partitions(spark)
            }
        options = self.stream_options(spark.sparkContext.defaultParallelism, starts)
        records = from_kafka(spark.readStream.format("kafka").options(**options).load())
        return records.filter(from_offsets(starts or {}))

    def partitions(self, spark: SparkSession) -> list[int]:
        """Return the topic's partition numbers."""
        with self._client(spark) as client:
            return [info.partition() for info in client.partitionsFor(self.name)]

    def ends_at(self, spark: SparkSession, timestamp: datetime) -> Offsets:
        """Return each partition's first offset at or after `timestamp`, or else its end offset."""
        partition_cls = spark._jvm.org.apache.kafka.common.TopicPartition
        partitions = [
            partition_cls(self.name, partition) for partition in self.partitions(spark)
        ]
        with self._client(spark) as client:
            end_offsets = client.endOffsets(partitions)
            time_offsets = client.offsetsForTimes(
                dict.fromkeys(partitions, _to_epoch_millis(timestamp))
            )
        return {
            p.partition(): (
                time_offsets[p].offset() if time_offsets[p] else end_offsets[p]
            )
            for p in partitions
        }

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that sends keyless records and fails on any delivery error."""
        return (
            to_kafka(messages)
            .writeStream.format("kafka")
            .options(**self.write_options())
        )

    def send(self, messages: DataFrame, batch_id: int) -> None:
        """Publish one micro-batch. This is the batch equivalent of `writer`."""
        to_kafka(messages).write.format("kafka").options(**self.write_options()).save()

    def read_options(self, tasks: int, since: datetime | None = None) -> dict[str, str]:
        """Build the connector options for `read`. The broker's time index seeks to `since`."""
        options = self._consumer_options(tasks)
        if since is not None:
            options["startingTimestamp"] = str(_to_epoch_millis(since))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        return options

    def stream_options(
        self, tasks: int, starts: Offsets | None = None
    ) -> dict[str, str]:
        """Build the connector options for `stream`. `starts` must include every partition."""
        starting_offsets = (
            self.starting_offsets if starts is None else json.dumps({self.name: starts})
        )
        return {
            **self._consumer_options(tasks),
            "startingOffsets": starting_offsets,
            "maxOffsetsPerTrigger": str(self.records_per_batch),
        }

    def write_options(self) -> dict[str, str]:
        """Build the connector options for `writer`."""
        return {**self._connection_options(), "topic": self.name, "kafka.acks": "all"}

    def _consumer_options(self, tasks: int) -> dict[str, str]:
        return {
            **self._connection_options(),
            "subscribe": self.name,
            "groupIdPrefix": self.group,
            "includeHeaders": "true",
            "failOnDataLoss": "true",
            # Split the offset range of a skewed partition across multiple tasks.
            "minPartitions": str(tasks),
        }

    def _connection_options(self) -> dict[str, str]:
        return {
            f"kafka.{name}": value for name, value in self._client_settings().items()
        }

    def _client_settings(self) -> dict[str, str]:
        return {"bootstrap.servers": self.servers, **self.client_options}

    @contextmanager
    def _client(self, spark: SparkSession) -> Iterator[Any]:
        """Yield a JVM `KafkaConsumer` from the connector's client library for offset lookups."""
        settings = {
            **self._client_settings(),
            "key.deserializer": _BYTE_ARRAY_DESERIALIZER,
        }
        consumer_cls = spark._jvm.org.apache.kafka.clients.consumer.KafkaConsumer
        with closing(
            consumer_cls(settings | {"value.deserializer": _BYTE_ARRAY_DESERIALIZER})
        ) as client:
            yield client


Topic = FolderTopic | KafkaTopic


def stored_topic(data_dir: str, name: str = defaults.TOPIC) -> FolderTopic:
    """Return a topic backed by the `topic_records` table in `data_dir`."""
    return FolderTopic(table_path(data_dir, "topic_records"), name)


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to topic records."""
    headers = F.filter("headers", lambda header: header["key"] == _ORIGIN_HEADER)
    origin_offset = get(headers, 0)["value"].cast("string").try_cast("long")
    return kafka_df.select(
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("msg_time"),
        col("timestampType").alias("msg_time_type"),
        coalesce(origin_offset, "offset").alias("origin_offset"),
        col("timestamp").alias("appended_at"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema."""
    origin_header = struct(
        lit(_ORIGIN_HEADER).alias("key"),
        col("msg_offset").cast("string").cast("binary").alias("value"),
    )
    return messages.select(
        col("payload").cast("binary").alias("value"),
        array(origin_header).alias("headers"),
    )


def _to_epoch_millis(timestamp: datetime) -> int:
    return int(timestamp.timestamp() * 1000)
