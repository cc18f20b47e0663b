"""Salted joins for skewed keys.

Each row's `salt` is derived from its other columns. The per-key aggregate tracks which salts the
key's rows use and is replicated only for those. Joining on key and salt then spreads a hot key
across many tasks without adding overhead for rare keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    coalesce,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# One salt per bit of a long, so a group's salts fit in a single bitmask.
_NUM_SALTS = 64


def salt(*columns: Column | str) -> Column:
    """Hash `columns` into a `salt` column that splits up the rows of a hot key."""
    return pmod(xxhash64(*columns), lit(_NUM_SALTS)).cast("int").alias("salt")


def salt_bitmask() -> Column:
    """Aggregate a group's salts into a bitmask column named `salts`."""
    return expr("bit_or(shiftleft(1L, salt))").alias("salts")


def explode_salts(groups: DataFrame) -> DataFrame:
    """Replicate each group once per salt in its `salts` bitmask, for a join on key and `salt`."""
    all_salts = sequence(lit(0), lit(_NUM_SALTS - 1))
    used_salts = F.filter(all_salts, lambda bit: bit_get("salts", bit) == 1)
    return groups.withColumn("salt", explode(used_salts)).drop("salts")


def relabel_salted(rows: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    """Remap potentially skewed `columns` with a salted join to a two-column (old, new) mapping.

    Unmapped values are unchanged. `rows` is read more than once, so it should be materialized.
    """
    salted = rows.select("*", salt(*rows.columns))
    values = salted.select(explode(array(*columns)).alias("_old"), "salt")
    lookup = (
        values.groupBy("_old")
        .agg(salt_bitmask())
        .join(mapping.toDF("_old", "_new"), "_old")
    )
    for column in columns:
        replacements = explode_salts(lookup).withColumnRenamed("_old", column)
        mapped = salted.join(replacements, [column, "salt"], "left")
        salted = mapped.withColumn(column, coalesce("_new", column)).drop("_new")
    return salted.select(*rows.columns)
