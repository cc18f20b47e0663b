"""Load JSON Lines files into a typed post store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from placefeed.functions.times import post_time, utc_day
from placefeed.job import Job
from placefeed.operators.parsing import is_blank, parse_posts, reject_reason
from placefeed.schema import DATE, POST, STRING, fields_of, struct_type
from placefeed.streaming.runner import append_files

_OUTPUT_SCHEMA = struct_type(
    **fields_of(POST), reason=STRING, payload=STRING, output=STRING, day=DATE
)


def load_lines(lines: DataFrame, path: str, job: Job) -> StreamingQuery:
    """Parse lines into posts and write all their fields, partitioned by UTC post date.

    Blank lines are dropped and other non-post lines are quarantined. Both outputs are partitions
    of one sink, so each line is parsed once and the two commit atomically. The job's checkpoint
    tracks processed files, which makes reruns idempotent.
    """
    parsed = parse_posts(lines.filter(~is_blank("payload")), "payload")
    is_post = isnotnull("id")
    rows = parsed.select(
        *POST.fieldNames(),
        reject_reason("payload", time_required=False).alias("reason"),
        when(~is_post, col("payload")).alias("payload"),
        when(is_post, "posts").otherwise("quarantine").alias("output"),
        when(is_post, utc_day(post_time())).alias("day"),
    )
    return append_files(rows, path, job, "output", "day")


def loaded_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read the loaded posts. `day` is null for posts without a valid timestamp."""
    return _read_output(spark, path, "posts").select(*POST.fieldNames(), "day")


def quarantined_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the quarantined lines with their rejection reasons."""
    return _read_output(spark, path, "quarantine").select("reason", "payload")


def _read_output(spark: SparkSession, path: str, output_name: str) -> DataFrame:
    return (
        spark.read.schema(_OUTPUT_SCHEMA)
        .parquet(path)
        .filter(col("output") == output_name)
    )
