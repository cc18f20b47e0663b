"""Partition end offsets, offset gaps, consumer lag and commit rewinds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    max_by,
    octet_length,
    shiftright,
    struct,
    when,
)

from placefeed.functions.times import HOUR, period_index
from placefeed.operators.records import PARTITION_KEYS, committed_positions
from placefeed.operators.sequences import adjacent_pairs
from placefeed.sources.files import read_table
from placefeed.storage import materialize

# Topic partitions can be heavily skewed, so they are processed in blocks of 2^14 offsets.
_BLOCK_BITS = 14


def summarize_partitions(records: DataFrame) -> DataFrame:
    """Return each partition's offset range, record count, total bytes and last record timestamp."""
    return records.groupBy(*PARTITION_KEYS).agg(
        F.min("msg_offset").alias("first_offset"),
        (F.max("msg_offset") + 1).alias("end_offset"),
        count("*").alias("records"),
        coalesce(F.sum(octet_length("msg_value")), lit(0)).alias("total_bytes"),
        max_by("msg_time", "msg_offset").alias("last_time"),
    )


def find_gaps(records: DataFrame) -> DataFrame:
    """Return each range of missing offsets with the timestamps of the records on either side."""
    record_pairs = adjacent_pairs(
        records, PARTITION_KEYS, struct("msg_offset", "msg_time"), _block("msg_offset")
    )
    previous = col("before.msg_offset")
    current = col("after.msg_offset")
    return record_pairs.filter(current > previous + 1).select(
        *PARTITION_KEYS,
        (previous + 1).alias("gap_start"),
        (current - 1).alias("gap_end"),
        (current - previous - 1).alias("missing"),
        col("before.msg_time").alias("time_before"),
        col("after.msg_time").alias("time_after"),
    )


def measure_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each consumer group's lag in every partition of the topics it consumes.

    Offsets can have gaps, so lag is a record count rather than an offset difference. Fully unread
    blocks are summed from counts shared by all groups. Only the block containing the group's
    committed offset is compared record by record.
    """
    records = records.select(
        *PARTITION_KEYS, _block("msg_offset"), "msg_offset", "msg_time"
    )
    block_stats = records.groupBy(*PARTITION_KEYS, "block").agg(
        count("*").alias("records"),
        F.min("msg_time").alias("msg_time"),
        F.max("msg_offset").alias("msg_offset"),
    )
    committed_offsets = materialize(committed_positions(commits))
    consumer_keys = ["group_name", *PARTITION_KEYS]

    whole_blocks = (
        block_stats.join(
            committed_offsets.select("group_name", "topic").distinct(), "topic"
        )
        .join(committed_offsets, consumer_keys, "left")
        .withColumn(
            "ahead", isnull("next_offset") | (col("block") > _block("next_offset"))
        )
    )
    current_block = records.join(
        committed_offsets.select("*", _block("next_offset")), [*PARTITION_KEYS, "block"]
    ).withColumns({"records": lit(1), "ahead": col("msg_offset") >= col("next_offset")})

    is_unread = col("ahead")
    return (
        whole_blocks.unionByName(current_block)
        .groupBy(*consumer_keys, "next_offset")
        .agg(
            (F.max("msg_offset") + 1).alias("end_offset"),
            F.sum(when(is_unread, col("records")).otherwise(0)).alias("unread"),
            F.min(when(is_unread, col("msg_time"))).alias("oldest_unread"),
        )
    )


def find_rewinds(commits: DataFrame) -> DataFrame:
    """Find commits that rewind a group's offset, using the highest offset for timestamp ties."""
    consumer_keys = ["group_name", *PARTITION_KEYS]
    max_offset = F.max("next_offset").alias("next_offset")
    deduped_commits = commits.groupBy(*consumer_keys, "committed_at").agg(max_offset)
    commit_pairs = adjacent_pairs(
        deduped_commits,
        consumer_keys,
        struct("committed_at", "next_offset"),
        period_index("committed_at", HOUR),
    )
    previous = col("before.next_offset")
    current = col("after.next_offset")
    return commit_pairs.filter(current < previous).select(
        *consumer_keys,
        "after.committed_at",
        previous.alias("from_offset"),
        current.alias("to_offset"),
        (previous - current).alias("offsets_back"),
    )


def partition_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the end offset and size of each topic partition."""
    return summarize_partitions(read_table(spark, data_dir, "topic_records"))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's offset gaps, which indicate lost records."""
    return find_gaps(read_table(spark, data_dir, "topic_records"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lag per consumer group and partition."""
    records = read_table(spark, data_dir, "topic_records")
    return measure_lag(records, read_table(spark, data_dir, "offset_commits"))


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer group offset rewinds, which explain downstream duplicates."""
    return find_rewinds(read_table(spark, data_dir, "offset_commits"))


def _block(offset_column: str) -> Column:
    return shiftright(offset_column, _BLOCK_BITS).alias("block")
