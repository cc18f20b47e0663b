"""Record ordering, partition offsets and consumer group positions for a topic."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    make_valid_utf8,
    struct,
    unix_micros,
    unix_millis,
)

from placefeed.schema import LONG, struct_type

PARTITION_KEYS = ["topic", "partition_no"]
POSITION = struct_type(arrival=LONG, partition_no=LONG, msg_offset=LONG)
POSITION_FIELDS = POSITION.fieldNames()

# Maps partition number to offset. May cover only some of a topic's partitions.
Offsets = dict[int, int]


def position(arrival: Column, partition_no: Column, msg_offset: Column) -> Column:
    """Build a record's sort key. Deduplication keeps the lowest position for each key."""
    fields = zip((arrival, partition_no, msg_offset), POSITION_FIELDS)
    return struct(*(column.cast("long").alias(name) for column, name in fields))


def sent_order() -> Column:
    """Return a sort key that orders records by send time, then by partition and offset."""
    return position(unix_micros("msg_time"), col("partition_no"), col("msg_offset"))


def origin_order() -> Column:
    """Return a sort key for the producer's read order, regardless of arrival time in the topic."""
    return position(col("origin_offset"), col("partition_no"), col("msg_offset"))


def committed_positions(commits: DataFrame) -> DataFrame:
    """Return the last committed `next_offset` per group and partition, even after a rewind."""
    latest = F.max(struct("committed_at", "next_offset"))
    return commits.groupBy("group_name", *PARTITION_KEYS).agg(
        latest["next_offset"].alias("next_offset")
    )


def positions_at(records: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the first offset sent at or after `timestamp` in each partition of a topic."""
    records_since = records.filter(col("msg_time") >= timestamp)
    return records_since.groupBy("partition_no").agg(
        F.min("msg_offset").alias("next_offset")
    )


def collect_offsets(positions: DataFrame) -> Offsets:
    """Collect each partition's `next_offset` from a DataFrame with one row per partition."""
    return dict(positions.select("partition_no", "next_offset").collect())


def get_end_offsets(records: DataFrame) -> Offsets:
    """Return each partition's end offset (its last record's offset plus one)."""
    return dict(records.groupBy("partition_no").agg(F.max("msg_offset") + 1).collect())


def from_offsets(start_offsets: Offsets) -> Column:
    """Match records at or after their partition's start offset, or in a partition without one.

    The predicate uses only simple comparisons, so Spark can push it down to the scan.
    """
    partition = col("partition_no")
    offset = col("msg_offset")
    predicates = [
        (partition != number) | (offset >= start)
        for number, start in start_offsets.items()
    ]
    # Combine pairwise into a balanced tree: a chain of thousands would overflow the planner's stack.
    while len(predicates) > 1:
        predicates = [*predicates[2:], predicates[0] & predicates[1]]
    return predicates[0] if predicates else lit(True)


def format_record() -> Column:
    """Format a record as one printable line: `- 'VALUE' TOPIC OFFSET MILLIS`."""
    value = coalesce(make_valid_utf8(col("msg_value").cast("string")), lit("None"))
    millis = unix_millis("msg_time")
    return format_string("- '%s' %s %d %d", value, "topic", "msg_offset", millis)
