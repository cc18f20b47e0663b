"""Keyed table backed by partitioned Parquet folders, for jobs that run without a database.

Merges are copy-on-write and read only the affected partitions. New keys are appended to their
partition, and a partition is rewritten when an existing row changes. The active files therefore
contain one row per key, so reads need no deduplication.
"""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, isnotnull, lit, struct, when

from placefeed.operators.records import POSITION
from placefeed.schema import BOOLEAN, TableLayout, fields_of, struct_type
from placefeed.sinks.partitioned_folder import Commit, PartitionedFolder, partition_of
from placefeed.storage import cached, publish_view

# Tombstones for deleted keys are stored in a sibling partition with this suffix.
_TOMBSTONE_SUFFIX = "-deleted"
_MAX_ATTEMPTS = 20
# Spark replaces a view in two steps, so writers in the same process must publish serially.
_PUBLISH_LOCK = threading.Lock()


class FolderTable:
    """A folder-backed `KeyedTable`, published as a view in the Spark catalog if `name` is set.

    Writes through the same instance are serialized. A write that conflicts with another writer is
    retried against the latest commit. A partition is compacted into one subfolder once it has
    `merge_after` subfolders.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        name: str | None = None,
        merge_after: int = 16,
    ) -> None:
        self.spark = spark
        self.path = path
        self.layout = layout
        self.name = name
        self.merge_after = merge_after
        file_schema = struct_type(
            **fields_of(layout.schema), _position=POSITION, _deleted=BOOLEAN
        )
        self.files = PartitionedFolder(spark, path, file_schema)
        self._prefix = f"by-{'-'.join(layout.key)}."
        self._published: Commit | None = None
        self._writing = threading.Lock()

    def read(self, partitions: list[int] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to `partitions`."""
        commit = self._latest()
        subfolders = (
            _live_subfolders(commit)
            if partitions is None
            else commit.of(self._named(partitions))
        )
        return self.files.read(subfolders).select(*self.layout.columns)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._latest().number > 0

    def create(self, df: DataFrame | None = None) -> None:
        """Initialize the table with `df`. A table that already has a commit is left unchanged."""
        self._commit(lambda base: df is None or base.number > 0 or self._load(base, df))

    def recreate(self, df: DataFrame | None = None) -> None:
        """See `KeyedTable.recreate`. Old subfolders are superseded but not deleted."""
        self._commit(
            lambda base: self._load(base, self.files.read([]) if df is None else df)
        )

    def upsert(self, df: DataFrame, remove_where: Column | None = None) -> None:
        """See `KeyedTable.upsert`.

        Rows matching `remove_where` delete their key without a tombstone, so it can be reinserted.
        """
        should_keep = (
            lit(True) if remove_where is None else ~remove_where.eqNullSafe(True)
        )
        self._merge(df, when(should_keep, self._stored()), wins="NOT new <=> old")

    def insert_earliest(self, df: DataFrame) -> None:
        """See `KeyedTable.insert_earliest`."""
        new_row = self._stored(position=col("position"))
        self._merge(df, new_row, wins="old IS NULL OR new._position < old._position")

    def delete(self, keys_df: DataFrame) -> None:
        """See `KeyedTable.delete`. Rows remain in superseded files; see `files.purge`."""
        tombstones_df = keys_df.select(*self.layout.key).unionByName(
            self.files.read([]), True
        )
        self._merge(tombstones_df, self._stored(deleted=True), wins="true")

    def _merge(self, df: DataFrame, new_row: Column, wins: str) -> None:
        """Write `new_row` for each key where `wins`, a SQL predicate on `new` and `old`, is true.

        A null `new_row` removes the existing row.
        """
        changes_df = df.select(
            self._key(), self._partition().alias("partition"), new_row.alias("new")
        )
        with cached(changes_df):
            partitions = {
                row.partition
                for row in changes_df.select("partition").distinct().collect()
            }
            self._commit(
                lambda base: not partitions
                or self._apply(base, changes_df, partitions, wins)
            )

    def _apply(
        self, base: Commit, changes_df: DataFrame, partitions: set[str], wins: str
    ) -> bool:
        subfolders = base.of(
            partitions | {name + _TOMBSTONE_SUFFIX for name in partitions}
        )
        if not subfolders:
            return self._write(base, _new_rows(changes_df))
        existing_df = self.files.read(subfolders).select(
            self._key(), struct("*").alias("old")
        )
        joined_df = changes_df.join(existing_df, "key", "left").filter(
            "old._deleted IS NOT TRUE"
        )
        with cached(joined_df.filter(wins)) as updates_df:
            match_counts = dict(
                updates_df.groupBy("partition").agg(F.count("old")).collect()
            )
            folder_counts = Counter(map(partition_of, subfolders))
            to_compact = {
                name
                for name, count in folder_counts.items()
                if count >= self.merge_after
            }
            to_rewrite = base.of(
                to_compact | {name for name, count in match_counts.items() if count}
            )
            unchanged_df = self.files.read(to_rewrite).join(
                updates_df, self._key() == updates_df.key, "left_anti"
            )
            return not match_counts or self._write(
                base, unchanged_df.union(_new_rows(updates_df)), to_rewrite
            )

    def _load(self, base: Commit, df: DataFrame) -> bool:
        output_df = df.select(self._stored().alias("new")).select("new.*")
        return self._write(base, output_df, base.subfolders)

    def _write(
        self, base: Commit, df: DataFrame, to_replace: Collection[str] = ()
    ) -> bool:
        suffix = when(col("_deleted"), _TOMBSTONE_SUFFIX).otherwise("")
        return self.files.write(base, df, concat(self._partition(), suffix), to_replace)

    def _commit(self, try_write: Callable[[Commit], bool]) -> None:
        """Run a write, retrying on commit conflicts, then refresh the catalog view, if any."""
        with self._writing:
            if not any(try_write(self._latest()) for _ in range(_MAX_ATTEMPTS)):
                raise RuntimeError(
                    f"other writers keep overtaking this one at {self.path}"
                )
        with _PUBLISH_LOCK:
            while self.name and self._published != (commit := self._latest()):
                publish_view(
                    self.spark,
                    self.name,
                    self.layout.schema,
                    self.path,
                    _live_subfolders(commit),
                )
                self._published = commit

    def _latest(self) -> Commit:
        commit = self.files.latest()
        for name in map(partition_of, commit.subfolders[:1]):
            if not name.startswith(self._prefix):
                key = name.removeprefix("by-").partition(".")[0]
                raise ValueError(f"the table in {self.path} is keyed by {key}")
        return commit

    def _named(self, partitions: list[int]) -> set[str]:
        return {f"{self._prefix}{partition_id}" for partition_id in partitions}

    def _stored(self, position: Column | None = None, deleted: bool = False) -> Column:
        """Build the stored row struct: data columns, optional source position and deleted flag."""
        position_col = lit(position).cast(POSITION).alias("_position")
        return struct(
            *self.layout.columns, position_col, lit(deleted).alias("_deleted")
        )

    def _key(self) -> Column:
        """Build the join key as a struct, which makes equality null-safe."""
        return struct(*self.layout.key).alias("key")

    def _partition(self) -> Column:
        return concat(lit(self._prefix), expr(self.layout.partition).cast("string"))


def _new_rows(changes_df: DataFrame) -> DataFrame:
    return changes_df.filter(isnotnull("new")).select("new.*")


def _live_subfolders(commit: Commit) -> list[str]:
    return [name for name in commit.subfolders if not name.endswith(_TOMBSTONE_SUFFIX)]
