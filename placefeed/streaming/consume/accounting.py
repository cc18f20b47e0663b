"""Track record counts per batch and partition for the country stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import StreamingQuery

from placefeed import defaults
from placefeed.job import Job
from placefeed.operators.parsing import parse_posts
from placefeed.operators.selection import in_country
from placefeed.schema import INT, LONG, struct_type
from placefeed.sinks.batch_folders import BatchFolderSink
from placefeed.streaming.runner import for_each_batch

LOG_ENTRY_SCHEMA = struct_type(partition_no=INT, records=LONG, kept=LONG)


def batch_log_sink(spark: SparkSession, job: Job) -> BatchFolderSink:
    """Return the batch log sink, which holds one entry per batch and partition."""
    return BatchFolderSink(spark, job.path("log"), LOG_ENTRY_SCHEMA)


def log_batches(
    records: DataFrame, job: Job, country: str = defaults.HOME_COUNTRY
) -> StreamingQuery:
    """Log the total record count and the count matching `country` per batch and partition."""
    log_sink = batch_log_sink(records.sparkSession, job)

    def log_batch_counts(batch: DataFrame, batch_id: int) -> None:
        counts = count("*").alias("records"), count_if("kept").alias("kept")
        log_sink.append(batch.groupBy("partition_no").agg(*counts), batch_id)

    parsed = parse_posts(records, "msg_value", ["place.country_code"])
    flagged = parsed.select("partition_no", in_country(country).alias("kept"))
    return for_each_batch(flagged, log_batch_counts, job)


def partition_totals(batch_log: DataFrame) -> DataFrame:
    """Aggregate the batch log into record totals and a non-empty batch count per partition."""
    return batch_log.groupBy("partition_no").agg(
        F.sum("records").alias("records"),
        F.sum("kept").alias("kept"),
        count("*").alias("batches"),
    )
