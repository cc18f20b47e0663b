"""The main job: stream one country's posts from the raw topic into the serving table.

`placefeed serve` runs `serve_topic` from a settings file, on Kafka and a relational database or on
folders. The queries here run it on a data folder's topic and write to a table in the job's folder,
registered for SQL under the query's name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from placefeed.defaults import HOME_COUNTRY
from placefeed.functions.common import with_optimizer_barrier
from placefeed.job import Job
from placefeed.operators.flattening import FLAT_PATHS, to_serving_rows
from placefeed.operators.parsing import parse_posts, reject_reason
from placefeed.operators.ranking import first_per_key
from placefeed.operators.records import sent_order
from placefeed.operators.selection import in_country, with_profile_location
from placefeed.schema import (
    BINARY,
    INT,
    LONG,
    SERVING_BY_ID,
    SERVING_BY_TIME,
    STRING,
    struct_type,
)
from placefeed.sinks.batch_folders import BatchFolderSink
from placefeed.sinks.folder_table import FolderTable
from placefeed.sinks.keyed import KeyedTable
from placefeed.sources.files import read_table
from placefeed.sources.topics import stored_topic
from placefeed.storage import cached
from placefeed.streaming.runner import for_each_batch

REJECTED_RECORD_SCHEMA = struct_type(
    partition_no=INT, msg_offset=LONG, msg_value=BINARY, reason=STRING
)


def quarantine_sink(spark: SparkSession, job: Job) -> BatchFolderSink:
    """Return the sink that holds records rejected by `serve_topic`, with their original bytes."""
    return BatchFolderSink(spark, job.path("quarantine"), REJECTED_RECORD_SCHEMA)


def serve_topic(
    records: DataFrame,
    predicate: Column,
    table: KeyedTable,
    job: Job,
    order_by: Column | None = None,
) -> StreamingQuery:
    """Insert the payloads that match `predicate` into a serving table, creating it if needed.

    Preloaded rows are preserved. Records are deduplicated by key, keeping the first by `order_by`
    (send order by default), even if it arrives in a later batch. Late data is never dropped.
    Records that are malformed, lack a valid timestamp, or lack the id that the table is keyed by
    are quarantined.
    """
    key = table.layout.key
    quarantine = quarantine_sink(records.sparkSession, job)
    table.create()

    is_rejected = isnotnull("reason")
    validated = parse_posts(records, "msg_value", FLAT_PATHS).withColumn(
        "reason",
        with_optimizer_barrier(reject_reason("msg_value", id_required="id" in key)),
    )
    rows = to_serving_rows(
        validated.filter(predicate | is_rejected),
        "id",
        (sent_order() if order_by is None else order_by).alias("position"),
        "partition_no",
        "msg_offset",
        when(is_rejected, col("msg_value")).alias("msg_value"),
        "reason",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            quarantine.append(batch_df.filter(is_rejected), batch_id)
            table.insert_earliest(
                first_per_key(batch_df.filter(~is_rejected), key, "position")
            )

    return for_each_batch(rows, write_batch, job)


def country_feed(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Append the home country's posts to the time-keyed serving table, and return the table."""
    job = job or Job.new(spark)
    table = FolderTable(
        spark, job.path("serving"), SERVING_BY_TIME, name="country_feed"
    )
    table.create(read_table(spark, data_dir, "serving_by_time"))
    return _serve_and_read(spark, data_dir, in_country(HOME_COUNTRY), table, job)


def country_feed_by_id(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Write the country feed to the id-keyed table, where posts in the same second do not collide."""
    job = job or Job.new(spark)
    table = FolderTable(
        spark, job.path("serving"), SERVING_BY_ID, name="country_feed_by_id"
    )
    table.create(read_table(spark, data_dir, "serving_by_id"))
    return _serve_and_read(spark, data_dir, in_country(HOME_COUNTRY), table, job)


def profile_location_feed(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Write posts whose author's profile location is the country code to a new serving table."""
    job = job or Job.new(spark)
    table = FolderTable(
        spark, job.path("serving"), SERVING_BY_TIME, name="profile_location_feed"
    )
    return _serve_and_read(
        spark, data_dir, with_profile_location(HOME_COUNTRY), table, job
    )


def _serve_and_read(
    spark: SparkSession, data_dir: str, predicate: Column, table: KeyedTable, job: Job
) -> DataFrame:
    serve_topic(
        stored_topic(data_dir).stream(spark), predicate, table, job
    ).awaitTermination()
    return table.read()
