"""Batch and streaming readers for Parquet tables and raw text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from placefeed.filesystem import is_file
from placefeed.schema import TABLES

# Input bytes per core in each micro-batch. Limits the batch size when processing a backlog.
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024
# Metadata column that identifies the source file and block of each text line.
TEXT_ORIGIN = "text_origin"
_LINES_PER_BATCH = 1 << 36


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under `data_dir`, which may be a Parquet file or folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in `schema.TABLES`."""
    return read_parquet(spark, table_path(data_dir, name), TABLES[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's existing files and any that are added later."""
    return stream_parquet(spark, table_path(data_dir, name), TABLES[name])


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read exactly the `schema` columns of a Parquet file or folder, regardless of partitioning."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file or folder with the same columns as `read_parquet`."""
    if is_file(spark, path):
        # The streaming file source accepts a single file only through a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        _reader(spark, files_per_batch)
        .schema(schema)
        .parquet(path)
        .select(*schema.fieldNames())
    )


def stream_text(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from the UTF-8 text files in a landing folder, with the `feed_lines` columns.

    Text files have no IDs or timestamps, so `line_id` is a hash of the file path and line content,
    and `received_at` is the file modification time. Use `assign_line_ids` for unique, ordered
    IDs.
    """
    origin_cols = (
        f"_metadata.file_{name}"
        for name in ("modification_time", "path", "block_start")
    )
    return (
        _reader(spark, files_per_batch)
        .text(folder)
        .select(
            shiftrightunsigned(xxhash64("_metadata.file_path", "value"), 1).alias(
                "line_id"
            ),
            col("_metadata.file_modification_time").alias("received_at"),
            col("value").alias("payload"),
            struct(*origin_cols).alias(TEXT_ORIGIN),
        )
    )


def assign_line_ids(batch_df: DataFrame, batch_id: int) -> DataFrame:
    """Assign each row of a `stream_text` micro-batch a `line_id` that increases in arrival order.

    IDs are ordered by batch, file modification time, file path and position in the file. Each task
    reads a file block sequentially, so only one row per block is sorted rather than every line.
    """
    indexed_df = batch_df.withColumn("place", monotonically_increasing_id())
    blocks_df = indexed_df.groupBy(TEXT_ORIGIN).agg(
        F.min("place").alias("first"), count("*").alias("n")
    )
    preceding_lines = F.sum("n").over(Window.orderBy(TEXT_ORIGIN)) - col("n")
    offsets_df = blocks_df.select(
        TEXT_ORIGIN, (preceding_lines - col("first")).alias("shift")
    )
    line_id = col("place") + col("shift") + batch_id * _LINES_PER_BATCH
    return (
        indexed_df.join(offsets_df, TEXT_ORIGIN)
        .withColumn("line_id", line_id)
        .select(*batch_df.columns)
    )


def _reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", cores * BATCH_BYTES_PER_CORE)
