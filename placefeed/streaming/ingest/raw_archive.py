"""Archive the raw feed so it can be replayed through any downstream job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from placefeed.functions.times import utc_day
from placefeed.job import Job
from placefeed.schema import DATE, TABLES, fields_of, struct_type
from placefeed.sources.files import read_parquet, stream_parquet, stream_table
from placefeed.streaming.runner import append_files

ARCHIVED_LINE_SCHEMA = struct_type(**fields_of(TABLES["feed_lines"]), ingest_date=DATE)


def archive_lines(lines: DataFrame, path: str, job: Job) -> StreamingQuery:
    """Append every line to the archive without parsing, partitioned by UTC ingest date.

    Uses Parquet because text files cannot represent nulls or embedded line breaks.
    """
    lines_with_date = lines.withColumn("ingest_date", utc_day("received_at"))
    return append_files(lines_with_date, path, job, "ingest_date")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived lines. Filtering on `ingest_date` enables partition pruning."""
    return read_parquet(spark, path, ARCHIVED_LINE_SCHEMA)


def replay_archive(spark: SparkSession, path: str) -> DataFrame:
    """Stream the archived lines as a drop-in replacement for the feed."""
    return stream_parquet(spark, path, ARCHIVED_LINE_SCHEMA)


def raw_archive_replay(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Archive the entire feed by ingest date and read it back."""
    job = job or Job.new(spark)
    path = job.path("raw")
    archive_lines(
        stream_table(spark, data_dir, "feed_lines"), path, job
    ).awaitTermination()
    return read_archive(spark, path).select("line_id", "ingest_date", "payload")
