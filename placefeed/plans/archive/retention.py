"""Retention for the raw and typed archives: purging expired rows and deleted posts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from placefeed.defaults import RETENTION_DAYS
from placefeed.functions.times import utc_day
from placefeed.job import Job
from placefeed.operators.parsing import parse_posts, extract_deleted_ids
from placefeed.schema import BY_POST_ID, LONG, TABLES, TableLayout, struct_type
from placefeed.sinks.folder_table import FolderTable
from placefeed.sinks.partitioned_folder import Commit, PartitionedFolder, partition_of
from placefeed.sources.files import read_table
from placefeed.storage import materialize, materialize_with_metric

_DELETED_IDS_LAYOUT = TableLayout(
    struct_type(id=LONG), key=("id",), partition=BY_POST_ID
)


@dataclass(frozen=True)
class Archives:
    """Raw feed lines and typed posts, partitioned by UTC received day, plus all deleted ids."""

    raw: PartitionedFolder
    typed: PartitionedFolder
    withdrawn: FolderTable

    @classmethod
    def under(cls, spark: SparkSession, base_dir: str) -> Archives:
        """Return the archives stored under `base_dir`."""
        return cls(
            PartitionedFolder(spark, f"{base_dir}/raw", TABLES["feed_lines"]),
            PartitionedFolder(spark, f"{base_dir}/typed", TABLES["post_archive"]),
            FolderTable(spark, f"{base_dir}/withdrawn", _DELETED_IDS_LAYOUT),
        )

    def create(self, lines: DataFrame, posts: DataFrame) -> None:
        """Run the initial load of each archive that has no commits yet."""
        for archive, df in ((self.raw, lines), (self.typed, posts)):
            if not archive.latest().number:
                archive.write(Commit(), df, _received_day())

    def catch_up(self, lines: DataFrame, posts: DataFrame, cutoff_date: date) -> None:
        """Incrementally load new source rows, or `create` the archives on the first run.

        Incremental loads skip rows received before `cutoff_date` and posts known to be deleted, so
        purged rows are never reinserted. Delete notices on lines too old to load are still recorded.
        """
        if not self.raw.latest().number:
            self.create(lines, posts)
            return
        is_recent = col("received_at") >= datetime.combine(cutoff_date, time(), UTC)
        _insert_missing_rows(
            self.raw, lines.filter(is_recent), "line_id", self.withdrawn.read()
        )
        _insert_missing_rows(
            self.typed, posts.filter(is_recent), "id", self.withdrawn.read()
        )
        self.withdrawn.upsert(extract_deleted_ids(lines.filter(~is_recent)).distinct())


def enforce_retention(
    archives: Archives, as_of: date, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Purge deleted posts and rows received more than `retention_days` before `as_of`.

    Returns the `rows_before`, `expired`, `withdrawn` and `rows_after` counts per `store` and
    `received_day`, with `rows_after` read back from storage. Deleted ids are persisted before the
    purge, so they still apply after their delete notices expire, and a failed run is safe to retry.
    """
    archives.withdrawn.upsert(extract_deleted_ids(archives.raw.read()).distinct())
    deleted_ids = archives.withdrawn.read()
    cutoff_date = as_of - timedelta(days=retention_days)
    raw_stats = _purge_archive(archives.raw, deleted_ids, cutoff_date).select(
        lit("raw").alias("store"), "*"
    )
    return raw_stats.union(
        _purge_archive(archives.typed, deleted_ids, cutoff_date).select(
            lit("typed"), "*"
        )
    )


def archive_retention(
    spark: SparkSession,
    data_dir: str,
    job: Job | None = None,
    as_of: date = date(2024, 3, 25),
) -> DataFrame:
    """Apply two-week retention to both archives, purge deleted posts, and report row counts."""
    archives = Archives.under(spark, (job or Job.new(spark)).folder)
    archives.create(
        *(read_table(spark, data_dir, name) for name in ("feed_lines", "post_archive"))
    )
    return enforce_retention(archives, as_of)


def _insert_missing_rows(
    archive: PartitionedFolder, source: DataFrame, key: str, deleted_ids: DataFrame
) -> None:
    """Insert source rows whose key is not in the archive, skipping deleted posts.

    Keys are compared first, so full rows are read only from the earliest missing row onwards.
    """
    snapshot = archive.latest()
    source_keys = (
        _flag_deleted_rows(source, deleted_ids)
        .filter(isnull("fate"))
        .select(key, "received_at")
    )
    missing, start_micros = materialize_with_metric(
        source_keys.join(
            archive.read(snapshot.subfolders).select(key), key, "left_anti"
        ),
        F.min(unix_micros("received_at")),
    )
    if start_micros is None:
        return
    recent = source.filter(col("received_at") >= timestamp_micros(lit(start_micros)))
    if not archive.write(
        snapshot, recent.join(missing.select(key), key, "left_semi"), _received_day()
    ):
        raise RuntimeError(
            f"{archive.path} was written to meanwhile; run the retention again"
        )


def _purge_archive(
    archive: PartitionedFolder, deleted_ids: DataFrame, cutoff_date: date
) -> DataFrame:
    """Drop expired partitions and deleted posts, and return per-day row counts.

    Expired partitions are read only for counting. Only partitions with deleted posts are rewritten.
    """
    snapshot = archive.latest()
    expired = [
        name
        for name in snapshot.subfolders
        if partition_of(name) < cutoff_date.isoformat()
    ]
    unexpired_rows = archive.read(sorted(set(snapshot.subfolders) - set(expired)))
    flagged_rows = _flag_deleted_rows(unexpired_rows, deleted_ids).unionByName(
        archive.read(expired).withColumn("fate", lit("expired"))
    )
    counts_before = materialize(
        flagged_rows.groupBy(_received_day()).agg(
            count("*").alias("rows_before"),
            *(
                count_if(col("fate") == reason).alias(reason)
                for reason in ("expired", "withdrawn")
            ),
        )
    )
    to_rewrite = snapshot.of(
        {
            str(row.received_day)
            for row in counts_before.filter("withdrawn > 0").collect()
        }
    )
    retained_rows = _flag_deleted_rows(archive.read(to_rewrite), deleted_ids).filter(
        isnull("fate")
    )
    if (expired or to_rewrite) and not archive.write(
        snapshot, retained_rows, _received_day(), expired + to_rewrite
    ):
        raise RuntimeError(
            f"{archive.path} was written to meanwhile; run the retention again"
        )
    archive.purge()
    counts_after = (
        archive.read().groupBy(_received_day()).agg(count("*").alias("rows_after"))
    )
    return counts_before.join(counts_after, "received_day", "left").fillna(
        {"rows_after": 0}
    )


def _flag_deleted_rows(df: DataFrame, deleted_ids: DataFrame) -> DataFrame:
    """Add a `fate` column: `withdrawn` for deleted posts, null otherwise."""
    posts = df if "id" in df.columns else parse_posts(df, "payload", ["id"])
    # Non-post lines all have a null id, so use a hash of their first column to avoid join skew.
    join_key = coalesce("id", xxhash64(df.columns[0]))
    joined = posts.join(
        deleted_ids.toDF("withdrawn_id"), join_key == col("withdrawn_id"), "left"
    )
    purge_reason = when(col("id") == col("withdrawn_id"), "withdrawn")
    return joined.select(*df.columns, purge_reason.alias("fate"))


def _received_day() -> Column:
    return utc_day("received_at").alias("received_day")
