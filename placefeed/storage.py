"""Helpers for reading and writing storage shared by all executors.

Data is never overwritten. Every write goes to a new directory that is published only once it is
complete, so failed or retried writes are safe.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from placefeed.filesystem import (
    list_committed_directories,
    list_directory,
    qualify_path,
)
from placefeed.sinks.ddl import validate_identifier, quoted

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_COALESCE_CACHED_PARTITIONS_SETTING = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)
# Opening a file costs more than writing a few rows, so use all cores even for small outputs.
_PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"
}
# Up to this many directories, listing on the driver is faster than launching a Spark job.
DRIVER_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128"
}
_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
_VERSION_PATTERN = re.compile(r"version-(\d+)")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may go without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _LOCAL_MASTER_PATTERN.fullmatch(context.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="placefeed-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/placefeed/{purpose}-{uuid.uuid4().hex}"


def write_folder(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write `rows` to a new Parquet directory and read them back.

    Partitioned output is rebalanced first, so a small partition becomes one file and a
    skewed partition is still written by multiple tasks.
    """
    spark = rows.sparkSession
    rebalanced = rows.hint("rebalance", *partition_by) if partition_by else rows
    writer = rebalanced.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    with settings_where_unset(
        spark,
        _PARALLEL_WRITE_SETTINGS | DRIVER_LISTING_SETTINGS if partition_by else {},
    ):
        writer.partitionBy(*partition_by).parquet(path)
        return (
            spark.read.schema(rows.schema)
            .parquet(path)
            .select(*map(quoted, rows.columns))
        )


def store(
    rows: DataFrame, output: str, *partition_by: str, name: str | None = None
) -> DataFrame:
    """Write `rows` as the new version of `output` and read them back.

    Data goes to the next `version-N` subdirectory. `read_stored` and the optional view `name`
    switch to it only once the write is complete. Older versions can then be expired.
    """
    spark = rows.sparkSession
    version_matches = filter(
        None, map(_VERSION_PATTERN.fullmatch, list_directory(spark, output))
    )
    version = f"version-{max((int(match[1]) for match in version_matches), default=0) + 1:06d}"
    stored = write_folder(rows, f"{output}/{version}", *partition_by)
    if name:
        publish_view(
            spark, name, stored.schema, output, [version] if stored.inputFiles() else []
        )
    return stored


def read_stored(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest committed version of `output`."""
    versions = list_committed_directories(spark, f"{output}/version-*")
    if not versions:
        raise FileNotFoundError(f"nothing has been stored in {output}")
    return spark.read.parquet(versions[-1])


def publish_view(
    spark: SparkSession,
    name: str,
    schema: StructType,
    path: str,
    subfolders: Sequence[str],
) -> None:
    """Create or replace a catalog view over the given Parquet subdirectories of `path`."""
    columns = ", ".join(
        f"CAST({quoted(field.name) if subfolders else 'NULL'} AS {field.dataType.simpleString()})"
        f" AS {quoted(field.name)}"
        for field in schema
    )
    path_glob = quoted(f"{qualify_path(spark, path)}/{{{','.join(subfolders)}}}")
    source = f"FROM parquet.{path_glob}" if subfolders else "WHERE false"
    with settings_where_unset(spark, DRIVER_LISTING_SETTINGS):
        spark.sql(
            f"CREATE OR REPLACE VIEW {validate_identifier(name)} AS SELECT {columns} {source}"
        )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet in the shared directory.

    The result survives executor loss, has no lineage, and gives Spark accurate size statistics
    for choosing between broadcast and shuffle joins.
    """
    return write_folder(rows, new_folder(rows.sparkSession, "step"))


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize `rows` and also return an aggregate metric computed in the same pass."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized, observation.get["measure"]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame. `limit(0)` lets the optimizer eliminate joins against it."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


@contextmanager
def cached(rows: DataFrame, keep_partitioning: bool = False) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lost partitions are recomputed.

    Unless `keep_partitioning` is set, small partitions are coalesced to avoid writing one tiny
    file per shuffle partition.
    """
    allow_coalesce = str(not keep_partitioning).lower()
    with settings_where_unset(
        rows.sparkSession, {_COALESCE_CACHED_PARTITIONS_SETTING: allow_coalesce}
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def settings_where_unset(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark settings without overriding any that are already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
