"""Top-k selection per group. Each task applies the group limit before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], k: int, *order_by: Column | str
) -> DataFrame:
    """Return the first `k` rows of each group in the given order, with a 1-based `rank`.

    Spark pushes the limit below the shuffle only for `k` <= 1,000. Otherwise groups must be bounded.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return top_k_per_group(df, keys, 1, *order_by).drop("rank")
