"""Shared DataFrame helpers for adding columns, sampling and joining on skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from placefeed.functions.common import with_optimizer_barrier
from placefeed.operators.skew import explode_salts, salt_bitmask
from placefeed.storage import materialize, materialize_with_metric

BROADCAST_BYTES = 64 << 20
# Memory footprint of one key in Spark's hash table.
_KEY_BYTES = 48
_SAMPLE_HASH_RANGE = 1 << 40
_OVERSAMPLING_FACTOR = 1.25


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return transform(array(value), lambda x: body(x))[0]


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a column name not already in `df`, compared case-insensitively."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"{prefix}_{suffix}") not in existing
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as top-level columns."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, with_optimizer_barrier(struct_col))
    names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def row_key() -> Column:
    """Return a non-null join key that distinguishes rows by both `doc_id` and `text`."""
    return xxhash64("doc_id", "text")


def bounded_sample(df: DataFrame, limit: int, by: str | None = None) -> DataFrame:
    """Sample up to `limit` distinct rows, overall or per value of `by` (must be low-cardinality).

    Rows are selected by content hash, so the sample is independent of partitioning. Only a slight
    oversample is shuffled and materialized; its hashes then determine the exact cutoff.
    """
    hashed_df = df.select(
        struct("*").alias("row"),
        xxhash64(by or lit(0)).alias("stratum"),
        pmod(xxhash64(*df.columns), lit(_SAMPLE_HASH_RANGE)).alias("draw"),
    )
    sizes = hashed_df.groupBy("stratum").agg(approx_count_distinct("draw")).collect()
    target_size = _OVERSAMPLING_FACTOR * limit + 100
    oversampled_df = hashed_df.filter(
        _is_within_sample_bound(
            {key: _SAMPLE_HASH_RANGE * target_size / size for key, size in sizes}
        )
    )
    deduped_df = materialize(oversampled_df.dropDuplicates(["stratum", "draw"]))
    stratum_hashes = deduped_df.groupBy("stratum").agg(collect_list("draw")).collect()
    cutoffs = {key: sorted(hashes)[:limit][-1] for key, hashes in stratum_hashes}
    return deduped_df.filter(_is_within_sample_bound(cutoffs)).select("row.*")


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Materialize a table of numeric keys and add a broadcast hint if it fits `BROADCAST_BYTES`."""
    materialized_df, size_bytes = materialize_with_metric(
        keys_df, F.count("*") * _KEY_BYTES
    )
    return (
        broadcast(materialized_df) if size_bytes <= BROADCAST_BYTES else materialized_df
    )


def join_skewed(salted_df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner join `salted_df`, which may contain hot keys, with a table of any size.

    Broadcasts the table if its measured size allows, and otherwise joins on key and salt.
    """
    row_bytes = _KEY_BYTES + octet_length(to_json(struct(*table.columns)))
    materialized_df, size_bytes = materialize_with_metric(table, F.sum(row_bytes))
    if (size_bytes or 0) <= BROADCAST_BYTES:
        return salted_df.join(broadcast(materialized_df), key)
    matched_df = salted_df.groupBy(key).agg(salt_bitmask()).join(materialized_df, key)
    return salted_df.join(explode_salts(matched_df), [key, "salt"])


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _is_within_sample_bound(bounds: Mapping[int, float]) -> Column:
    """Check whether a row's sampling hash (`draw`) is at most the bound for its `stratum`."""
    cases = (when(col("stratum") == key, bound) for key, bound in bounds.items())
    return col("draw") <= coalesce(*cases, lit(-1))
