"""Helpers for processing Arrow batches on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

Item = TypeVar("Item")

_CONVERSION_CHUNK_ROWS = 256
_ROWS_PER_BATCH = 10_000
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def make_row_udf(func: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to each row of a batch."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*values) for values in _iter_row_values(columns)], arrow_type
        )

    _limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply, data_type)


def map_arrow_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: pa.Schema | str,
) -> DataFrame:
    """Apply `func` to each partition's iterator of Arrow batches."""
    _limit_arrow_batch_size(df.sparkSession)
    spark_schema = schema if isinstance(schema, str) else from_arrow_schema(schema)
    return df.mapInArrow(func, spark_schema)


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples of Python values."""
    for batch in batches:
        yield from _iter_row_values(batch.columns)


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert Python tuples to Arrow batches. Batching is by row count, so rows should be small."""
    for chunk in chunked(rows, lambda _: 1, _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)


def chunked(
    items: Iterable[Item], get_size: Callable[[Item], int], max_size: int
) -> Iterator[list[Item]]:
    """Group consecutive items into chunks with a total size of at most `max_size`.

    An item larger than `max_size` gets its own chunk.
    """
    chunk, chunk_size = [], 0
    for item in items:
        if chunk and chunk_size + get_size(item) > max_size:
            yield chunk
            chunk, chunk_size = [], 0
        chunk.append(item)
        chunk_size += get_size(item)
    if chunk:
        yield chunk


def hash_words(text: bytes | None) -> np.ndarray:
    """Return a 64-bit hash of each word, splitting on ASCII whitespace."""
    words = (text or b"").split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of `ngram_size` consecutive symbols."""
    hashes = symbols
    for offset in range(1, ngram_size):
        hashes = mix64(hashes[:-1]) + symbols[offset:]
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit values."""
    # The multiplier is the odd integer nearest to 2^64 divided by the golden ratio.
    product = values * np.uint64(0x9E3779B97F4A7C15)
    return product ^ (product >> np.uint64(32))


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the session already sets a limit.

    Several copies of each batch are held outside the JVM heap, and Spark's default allows
    document batches of up to 64 MB. Plans are evaluated lazily, so the setting must stay in place.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def _iter_row_values(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    """Yield rows as Python tuples, converting in chunks to avoid a full copy of the batch."""
    for start in range(0, len(columns[0]), _CONVERSION_CHUNK_ROWS):
        yield from zip(
            *(
                column.slice(start, _CONVERSION_CHUNK_ROWS).to_pylist()
                for column in columns
            )
        )
