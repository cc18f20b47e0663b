"""Validate topic records and quarantine those that cannot be served."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, octet_length, when
from pyspark.sql.streaming import StreamingQuery

from placefeed.job import Job
from placefeed.operators.parsing import parse_posts, reject_reason
from placefeed.schema import STRING, TABLES, fields_of, struct_type
from placefeed.sources.topics import stored_topic
from placefeed.streaming.runner import append_files

_VALIDATED_RECORD_SCHEMA = struct_type(
    **fields_of(TABLES["topic_records"]), reason=STRING, output=STRING
)


def validate_records(records: DataFrame, path: str, job: Job) -> StreamingQuery:
    """Write each record with its original bytes to `output=accepted` or `output=quarantine`.

    Both are partitions of one sink and commit atomically, so they always reconcile with the input.
    """
    validated = (
        parse_posts(records, "msg_value", ["id", "created_at"])
        .withColumn("reason", reject_reason("msg_value"))
        .withColumn(
            "output", when(isnull("reason"), "accepted").otherwise("quarantine")
        )
    )
    return append_files(
        validated.select(*_VALIDATED_RECORD_SCHEMA.fieldNames()), path, job, "output"
    )


def accepted_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the accepted records: posts with a valid timestamp."""
    return _read_output(spark, path, "accepted").drop("reason")


def quarantined_records(spark: SparkSession, path: str) -> DataFrame:
    """Read quarantined records with their `reason`: empty, malformed, not_a_post or bad_time."""
    return _read_output(spark, path, "quarantine")


def payload_rejects(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Validate the topic and return the quarantined records with their reasons and sizes."""
    job = job or Job.new(spark)
    path = job.path("records")
    validate_records(stored_topic(data_dir).stream(spark), path, job).awaitTermination()
    return quarantined_records(spark, path).select(
        "partition_no", "msg_offset", "reason", octet_length("msg_value").alias("size")
    )


def _read_output(spark: SparkSession, path: str, output_name: str) -> DataFrame:
    return (
        spark.read.schema(_VALIDATED_RECORD_SCHEMA)
        .parquet(path)
        .filter(col("output") == output_name)
        .drop("output")
    )
