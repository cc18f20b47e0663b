"""Test that stream results are unaffected by micro-batch boundaries or a crash at any write."""

from itertools import count
from operator import itemgetter
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from placefeed.catalog import QUERIES
from placefeed.plain_sql import load_statements
from placefeed.sinks import batch_folders, partitioned_folder
from placefeed.storage import write_folder
from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_matches_statement, assert_rows, collect_sorted_rows
from tests.samples import append_parquet_file, write_tables

STREAMS_BY_SOURCE = {
    "topic_records": [
        "country_feed",
        "country_feed_by_id",
        "profile_location_feed",
        "console_preview",
        "publish_results",
        "payload_rejects",
        "start_at_latest",
        "resume_after_stop",
        "author_profile_upsert",
        "sentiment_stream",
        "topic_to_archive",
    ],
    "feed_lines": [
        "box_feed_to_topic",
        "keyword_feed_to_topic",
        "sample_posts",
        "raw_archive_replay",
        "serving_deletions",
        "serving_table_upkeep",
        "feed_to_dashboard",
    ],
    "delimited_lines": ["delimited_country_feed"],
    "post_archive": [
        "unique_posts_stream",
        "post_volume_stream",
        "late_posts_stream",
        "population_map_stream",
        "hashtag_breakouts_stream",
        "author_sessions_stream",
        "reply_pairs_stream",
    ],
}
SOURCE_BY_STREAM = {
    name: table for table, names in STREAMS_BY_SOURCE.items() for name in names
}


def prepare_source_batches(name, input_dir, parts):
    """Write the edge-case tables with the stream's source empty, and return its rows in batches."""
    tables = generate_edge_case_tables()
    rows = tables.pop(SOURCE_BY_STREAM[name])
    write_tables(input_dir, **tables)
    # A subscription requires increasing log offsets, and the archive deduplicates by keeping
    # the first record appended. The other jobs are order-independent.
    if name == "topic_to_archive":
        rows.sort(key=itemgetter("msg_time", "partition_no", "msg_offset"))
    elif name != "start_at_latest":
        Random(1).shuffle(rows)
    batch_size = len(rows) // parts + 1
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


def remove_last_checkpoint_commits(job):
    """Delete each checkpoint's last commit to simulate a crash between batch writes and commit."""
    for commits_dir in Path(job.folder).rglob("commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()


def assert_complete(spark, name, result_df, awkward_dir):
    if statement := load_statements().get(name):
        assert_matches_statement(result_df, awkward_dir, statement)
    else:
        assert_rows(result_df, collect_sorted_rows(QUERIES[name](spark, awkward_dir)))


@pytest.mark.parametrize("name", SOURCE_BY_STREAM)
def test_restarts_and_batch_replay_do_not_change_results(
    spark, awkward_dir, tmp_path, job, name
):
    input_dir = tmp_path / "data"
    for batch_index, rows in enumerate(
        prepare_source_batches(name, input_dir, parts=3)
    ):
        append_parquet_file(input_dir, SOURCE_BY_STREAM[name], rows)
        if batch_index == 2:
            remove_last_checkpoint_commits(job)
        result_df = QUERIES[name](spark, str(input_dir), job)
    assert_complete(spark, name, result_df, awkward_dir)


@pytest.mark.parametrize(
    ("name", "failing_write"),
    [
        ("country_feed_by_id", 2),
        ("sentiment_stream", 1),
        ("late_posts_stream", 2),
        ("population_map_stream", 2),
        ("hashtag_breakouts_stream", 1),
    ],
)
def test_mid_batch_write_failure_raises_and_recovers_on_restart(
    spark, awkward_dir, tmp_path, job, monkeypatch, name, failing_write
):
    input_dir = tmp_path / "data"
    write_counter = count(1)
    first_batch, second_batch = prepare_source_batches(name, input_dir, parts=2)
    append_parquet_file(input_dir, SOURCE_BY_STREAM[name], first_batch)
    QUERIES[name](spark, str(input_dir), job)

    def fail_nth_write(*args):
        if next(write_counter) == failing_write:
            raise OSError("made-up outage")
        return write_folder(*args)

    for sink in (batch_folders, partitioned_folder):
        monkeypatch.setattr(sink, "write_folder", fail_nth_write)
    append_parquet_file(input_dir, SOURCE_BY_STREAM[name], second_batch)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        QUERIES[name](spark, str(input_dir), job)
    assert_complete(spark, name, QUERIES[name](spark, str(input_dir), job), awkward_dir)


@pytest.mark.parametrize("name", ["topic_to_archive", "reply_pairs_stream"])
def test_uncommitted_sink_files_are_not_read(spark, awkward_dir, tmp_path, job, name):
    input_dir = tmp_path / "data"
    for rows in prepare_source_batches(name, input_dir, parts=2):
        append_parquet_file(input_dir, SOURCE_BY_STREAM[name], rows)
        QUERIES[name](spark, str(input_dir), job)
    remove_last_checkpoint_commits(job)
    (sink_log,) = Path(job.folder).rglob("_spark_metadata")
    for entry in ("1", ".1.crc"):
        (sink_log / entry).unlink()
    assert_complete(spark, name, QUERIES[name](spark, str(input_dir), job), awkward_dir)
