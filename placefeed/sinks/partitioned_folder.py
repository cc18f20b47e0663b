"""Partitioned Parquet storage with atomic appends and overwrites.

Rows are written to new subfolders and become visible through the next numbered commit, whose
manifest lists the active subfolders. Only one writer can create a given commit number, so
concurrent writers detect conflicts (optimistic concurrency control).
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from placefeed.filesystem import (
    ManagedDirectories,
    exists,
    list_directory,
    promote,
    read_text,
    write_text,
)
from placefeed.storage import (
    DRIVER_LISTING_SETTINGS,
    empty_dataframe,
    settings_where_unset,
    write_folder,
)

PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class Commit:
    """A snapshot of the active subfolders as of commit `number`. Commits are numbered from 1."""

    number: int = 0
    subfolders: tuple[str, ...] = ()

    def of(self, partitions: Collection[str]) -> list[str]:
        """Return the subfolders that belong to `partitions`."""
        return [name for name in self.subfolders if partition_of(name) in partitions]


def partition_of(subfolder: str) -> str:
    """Extract the partition value from a subfolder path."""
    return subfolder.rpartition("=")[2]


class PartitionedFolder:
    """A partitioned Parquet dataset with a fixed schema, stored under `path`."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._own = ManagedDirectories(spark, path)
        self._known_number = 0

    def latest(self) -> Commit:
        """Return the latest commit, using exponential search as the commit log can be very long."""
        number, step = self._known_number, 1
        while step:
            if exists(self.spark, self._commit_path(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        self._known_number = number
        if not number:
            return Commit()
        manifest = read_text(self.spark, f"{self._commit_path(number)}/subfolders")
        return Commit(number, tuple(manifest.splitlines()))

    def read(self, subfolders: Iterable[str] | None = None) -> DataFrame:
        """Read the given subfolders, defaulting to all those in the latest commit."""
        to_read = self.latest().subfolders if subfolders is None else subfolders
        paths = [f"{self.path}/{name}" for name in to_read]
        reader = self.spark.read.schema(self.schema)
        with settings_where_unset(self.spark, DRIVER_LISTING_SETTINGS):
            return (
                reader.parquet(*paths)
                if paths
                else empty_dataframe(self.spark, self.schema)
            )

    def write(
        self,
        base: Commit,
        df: DataFrame,
        partition: Column,
        to_replace: Collection[str] = (),
    ) -> bool:
        """Commit `df` on top of `base`, superseding the subfolders in `to_replace`.

        Returns False without committing if another writer has committed since `base`.
        """
        write_dir = self._own.new("write")
        output_df = df.select(
            *self.schema.fieldNames(), partition.alias(PARTITION_COLUMN)
        )
        write_folder(output_df, f"{self.path}/{write_dir}", PARTITION_COLUMN)
        retained = sorted(set(base.subfolders) - set(to_replace))
        staging_path = f"{self.path}/_commits/draft-{uuid.uuid4().hex}"
        write_text(
            self.spark,
            f"{staging_path}/subfolders",
            "\n".join(retained + self._subfolders(write_dir)),
        )
        return promote(self.spark, staging_path, self._commit_path(base.number + 1))

    def superseded(self) -> list[str]:
        """List subfolders not in the latest commit. Delete them only while no writer is running."""
        write_dirs = [
            name
            for name in list_directory(self.spark, self.path)
            if name.startswith("write-")
        ]
        existing = {
            subfolder for name in write_dirs for subfolder in self._subfolders(name)
        }
        return sorted(existing - set(self.latest().subfolders))

    def purge(self) -> None:
        """Delete the superseded subfolders written by this instance."""
        for subfolder in self.superseded():
            self._own.remove_if_own(subfolder)

    def _subfolders(self, write_dir: str) -> list[str]:
        names = list_directory(self.spark, f"{self.path}/{write_dir}")
        return [
            f"{write_dir}/{name}"
            for name in sorted(names)
            if name.startswith(f"{PARTITION_COLUMN}=")
        ]

    def _commit_path(self, number: int) -> str:
        return f"{self.path}/_commits/{number:09d}"
