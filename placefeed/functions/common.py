"""Column expressions shared across queries."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    negative,
    struct,
    unix_date,
    when,
)


def all_not_null(*col_names: str) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return reduce(and_, (isnotnull(col_name) for col_name in col_names))


def with_optimizer_barrier(expr: Column) -> Column:
    """Wrap an expensive `select` or `withColumn` expression so filters do not re-evaluate it.

    Catalyst inlines a projected expression into every filter that references it, but not
    through a generator. This generator yields exactly one row per input row.
    """
    return explode(array(expr))


def max_by_weight(value_col: str, weight: Column | str) -> Column:
    """Aggregate to the non-null value with the highest `weight`, taking the smallest on ties."""
    candidate = struct(
        negative(weight).alias("lightness"), col(value_col).alias("value")
    )
    return F.min(when(isnotnull(value_col), candidate))["value"]


def sum_on_previous_day(value_col: str, *key_cols: str) -> Column:
    """Sum `value_col` over rows with the same keys on the previous `day`, or null if none exist."""
    previous_day = (
        Window.partitionBy(*key_cols).orderBy(unix_date("day")).rangeBetween(-1, -1)
    )
    return F.sum(value_col).over(previous_day)
