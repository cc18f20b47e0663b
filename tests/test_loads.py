"""Test the output of batch loads and that they are safe to rerun."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, struct, to_json

from placefeed.catalog import QUERIES
from placefeed.plans.archive.compaction import compact_archive
from placefeed.plans.archive.regions import route_to_boxes
from placefeed.plans.archive.retention import Archives, enforce_retention
from placefeed.schema import SERVING_BY_ID
from placefeed.sinks.folder_table import FolderTable
from placefeed.sources.files import read_table
from placefeed.storage import read_stored
from tests.comparing import assert_rows, collect_sorted_rows, select
from tests.samples import timestamp_at, make_feed_line, create_df, make_payload, post


def get_partition_dirs(spark, output_path):
    return {
        Path(file).parent.name for file in read_stored(spark, output_path).inputFiles()
    }


def rows_to_json(df):
    return df.select(to_json(struct("*")))


def test_rebuild_overwrites_all_existing_rows(spark, data_dir, awkward_dir, job):
    rebuild = QUERIES["serving_table_rebuild"]
    first_run_rows = collect_sorted_rows(rebuild(spark, awkward_dir, job))
    rebuild(spark, data_dir, job)
    assert_rows(rebuild(spark, awkward_dir, job), first_run_rows)


def test_backfill_is_idempotent(spark, awkward_dir, job):
    first_run_rows = collect_sorted_rows(
        QUERIES["serving_backfill_upsert"](spark, awkward_dir, job)
    )
    second_run_df = QUERIES["serving_backfill_upsert"](spark, awkward_dir, job)
    assert {row[-1] for row in first_run_rows} == {"inserted", "updated", "unchanged"}
    assert_rows(second_run_df, [(*row[:-1], "unchanged") for row in first_run_rows])


def test_posts_are_loaded_or_quarantined_without_truncation(spark, awkward_dir, job):
    QUERIES["width_rejects"](spark, awkward_dir, job)
    loaded_df = (
        FolderTable(spark, job.path("serving"), SERVING_BY_ID)
        .read()
        .select("id", "text")
    )
    rejected_df = read_stored(spark, job.path("quarantine")).select("id", "text")
    expected = select(
        awkward_dir, "SELECT id, text FROM posts WHERE event_time IS NOT NULL"
    )
    assert_rows(loaded_df.union(rejected_df), expected)
    assert loaded_df.select(F.max(length("text"))).first()[0] == 200


def test_compaction_preserves_values_and_is_idempotent(spark, awkward_dir, job):
    archive_df = read_table(spark, awkward_dir, "post_archive")
    compacted_df = compact_archive(archive_df, job.path("once"))
    recompacted_df = compact_archive(compacted_df, job.path("twice"))
    assert_rows(
        rows_to_json(compacted_df.drop("day")),
        set(collect_sorted_rows(rows_to_json(archive_df))),
    )
    assert_rows(
        rows_to_json(recompacted_df), collect_sorted_rows(rows_to_json(compacted_df))
    )
    assert (
        len(get_partition_dirs(spark, job.path("once")))
        == compacted_df.select("day").distinct().count()
    )


def test_routing_rerun_overwrites_all_box_partitions(spark, awkward_dir, job):
    boxes_df = read_table(spark, awkward_dir, "country_boxes")
    path = job.path("boxes")
    route_to_boxes(
        create_df(spark, "post_archive", [post(1, point=[30.4, 50])]), boxes_df, path
    )
    routed_df = route_to_boxes(
        create_df(spark, "post_archive", [post(2, point=[180, 5])]), boxes_df, path
    )
    for posts_df in (routed_df, spark.table("box_posts")):
        assert_rows(
            posts_df.select("box_code", "id", "text", "author.id"),
            [("XH", 2, "post 2", 1)],
        )
    assert get_partition_dirs(spark, path) == {"box=XH"}


def test_dashboard_rollup_overwrites_previous_summary(
    spark, data_dir, awkward_dir, job
):
    expected = collect_sorted_rows(QUERIES["dashboard_rollup"](spark, awkward_dir))
    QUERIES["dashboard_rollup"](spark, data_dir, job)
    QUERIES["dashboard_rollup"](spark, awkward_dir, job)
    assert_rows(read_stored(spark, job.path("summary")), expected)
    assert_rows(spark.sql("SELECT * FROM dashboard_rollup"), expected)


def test_retention_retry_applies_expired_delete_notices(spark, job, monkeypatch):
    expired_time = timestamp_at(days=7, seconds=-1)
    cutoff = timestamp_at(days=7)
    delete_notice = '{"delete": {"status": {"id": 2}}}'
    lines = [
        (delete_notice, expired_time),
        (make_payload(post(2)), cutoff),
        (make_payload(post(3)), cutoff),
        (None, cutoff),
    ]
    archives = Archives.under(spark, job.folder)
    archives.create(
        create_df(
            spark,
            "feed_lines",
            [make_feed_line(n, *line) for n, line in enumerate(lines)],
        ),
        create_df(
            spark,
            "post_archive",
            [post(1, expired_time), post(2, cutoff), post(2, cutoff), post(3, cutoff)],
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up outage"):
        patch.setattr(
            archives.typed, "write", Mock(side_effect=OSError("made-up outage"))
        )
        enforce_retention(archives, timestamp_at(days=21).date())
    assert (archives.raw.read().count(), archives.typed.read().count()) == (2, 4)

    expected_raw_stats = ("raw", cutoff.date(), 2, 0, 0, 2)
    assert_rows(
        enforce_retention(archives, timestamp_at(days=21).date()),
        [
            expected_raw_stats,
            ("typed", expired_time.date(), 1, 1, 0, 0),
            ("typed", cutoff.date(), 3, 0, 2, 1),
        ],
    )
    on_disk_df = spark.read.parquet(
        *map(str, Path(archives.typed.path).rglob("*.parquet"))
    )
    assert_rows(
        rows_to_json(on_disk_df),
        collect_sorted_rows(
            rows_to_json(create_df(spark, "post_archive", [post(3, cutoff)]))
        ),
    )


def test_catch_up_ingests_new_rows_and_notices_without_restoring_purged_rows(
    spark, job
):
    expired_time = timestamp_at(days=7, seconds=-1)
    cutoff = timestamp_at(days=7)
    archives = Archives.under(spark, job.folder)

    def ingest_and_enforce_retention(delete_notices, posts):
        lines = [
            make_feed_line(n, f'{{"delete":{{"status":{{"id":{n}}}}}}}', t)
            for n, t in delete_notices
        ]
        source_dfs = create_df(spark, "feed_lines", lines), create_df(
            spark, "post_archive", posts
        )
        archives.catch_up(*source_dfs, cutoff.date())
        return enforce_retention(archives, timestamp_at(days=21).date())

    delete_notices = [(2, cutoff)]
    posts = [post(1, expired_time), post(2, cutoff), post(3, cutoff), post(4, cutoff)]
    ingest_and_enforce_retention(delete_notices, posts)
    assert_rows(
        ingest_and_enforce_retention(
            [*delete_notices, (3, cutoff), (4, expired_time)],
            [*posts, post(5, cutoff), post(5, cutoff)],
        ),
        [("raw", cutoff.date(), 2, 0, 0, 2), ("typed", cutoff.date(), 4, 0, 2, 2)],
    )
    assert_rows(archives.typed.read().select("id"), [(5,), (5,)])
