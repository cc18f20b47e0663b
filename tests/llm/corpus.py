"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
COLLIDING_COLUMNS = """row fields_0 salt salt_0 key_0 row_0 row_key hashes_0 hashes bucket digest rank count
kind value weight component number first shard scan""".split() + [
    "a.b"
]


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return create_df(spark, "doc_id long, text string", rows)


def add_colliding_columns(df: DataFrame) -> DataFrame:
    """Add every column in `COLLIDING_COLUMNS`, each with its own name as the value."""
    return df.withColumns({name: lit(name) for name in COLLIDING_COLUMNS})


def preserves_colliding_columns(rows: list) -> bool:
    """Return whether `rows` is non-empty and retains all values set by `add_colliding_columns`."""
    return bool(rows) and all(
        row[name] == name for row in rows for name in COLLIDING_COLUMNS
    )


def generate_words(
    count: int, seed: int, letters: str = "abcdefghiklmnoprstu"
) -> list[str]:
    """Generate random words, nearly all distinct."""
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(4, 8))) for _ in range(count)]


def prose(count: int, seed: int, letters: str = "abcdefghiklmnoprstu") -> str:
    """Return the output of `generate_words` joined with spaces."""
    return " ".join(generate_words(count, seed, letters))
