"""Pairing of consecutive values in large ordered sequences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, isnotnull, isnull, lag, lead


def adjacent_pairs(
    df: DataFrame, keys: Sequence[str], value: Column, bucket: Column
) -> DataFrame:
    """Pair each `value` (as `after`) with the next smaller value for its key (as `before`).

    This is a skew-resistant `lag`. Each key's sequence is split into buckets that are sorted in
    parallel, and only the first and last row of each bucket go through a window over the whole
    key. Values must be non-null and distinct within a key, and `bucket` must be monotonically
    non-decreasing in `value`.
    """
    bucket_window = Window.partitionBy(*keys, "stretch").orderBy("after")
    key_window = Window.partitionBy(*keys).orderBy("after")
    lagged = df.select(*keys, bucket.alias("stretch"), value.alias("after")).select(
        *keys,
        lag("after").over(bucket_window).alias("before"),
        "after",
        lead("after").over(bucket_window).isNull().alias("closes"),
    )
    boundaries = lagged.withColumn("opens", isnull("before")).filter(
        col("opens") | col("closes")
    )
    boundary_pairs = boundaries.withColumn(
        "before", lag("after").over(key_window)
    ).filter("opens")
    pairs = lagged.unionByName(boundary_pairs.drop("opens"))
    return pairs.filter(isnotnull("before")).drop("closes")
