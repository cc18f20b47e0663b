"""Compaction of the append-only archive for analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull

from placefeed.functions.times import post_time, utc_day
from placefeed.job import Job
from placefeed.operators.ranking import first_per_key
from placefeed.sources.files import read_table
from placefeed.storage import store


def compact_archive(
    archive: DataFrame, path: str, name: str = "compacted_posts"
) -> DataFrame:
    """Deduplicate posts by id, write them partitioned by UTC posting `day`, and read them back.

    Posts without a valid time go to a separate partition. The result is exposed to SQL as `name`.
    """
    posts = first_per_key(archive, ["id"], "received_at")
    return store(posts.withColumn("day", utc_day(post_time())), path, "day", name=name)


def describe_compaction(archive: DataFrame, compacted: DataFrame) -> DataFrame:
    """Report each day's input row count and its output post count, id range and last arrival."""
    before = archive.select(utc_day(post_time()).alias("day"))
    after = compacted.select("day", "id", "received_at")
    return (
        after.unionByName(before, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            count_if(isnull("id")).alias("rows_before"),
            count("id").alias("posts"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.max("received_at").alias("last_received"),
        )
    )


def archive_compaction(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Deduplicate the archive, rewrite it partitioned by day, and return per-day statistics."""
    archive = read_table(spark, data_dir, "post_archive")
    compacted = compact_archive(archive, (job or Job.new(spark)).path("posts"))
    return describe_compaction(archive, compacted)
