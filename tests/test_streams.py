"""Tests for the side outputs of streaming jobs and their handling of late-arriving posts."""

import csv
import json
import os
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from placefeed.catalog import QUERIES
from placefeed.plain_sql import load_statements
from placefeed.sinks.batch_folders import BatchFolderSink
from placefeed.sinks.folder_table import FolderTable
from placefeed.sinks.jdbc_table import JdbcTable
from placefeed.sources.files import (
    read_table,
    stream_parquet,
    stream_table,
    stream_text,
)
from placefeed.sources.topics import FolderTopic, stored_topic
from placefeed.storage import settings_where_unset
from placefeed.streaming.consume import accounting, subscriptions, validation, viewer
from placefeed.streaming.ingest import landed_files, raw_archive
from placefeed.streaming.ingest.producer import forward_lines
from placefeed.streaming.live import hourly_mood, sessions, volume
from placefeed.streaming.runner import append_files, for_each_batch, run_to_files
from placefeed.streaming.serve import feeds, profiles
from placefeed.streaming.state import deduplicate_keep_first, emit_summary_changes
from tests.comparing import (
    assert_matches_statement,
    assert_rows,
    collect_sorted_rows,
    select,
)
from tests.databases import embedded_database
from tests.samples import (
    append_parquet_file,
    timestamp_at,
    create_df,
    make_payload,
    post,
    topic_record,
    write_tables,
)


@pytest.fixture
def after_each_batch(spark, tmp_path, job):
    """Return a function that runs a job once per input batch and collects each run's result."""

    def run_batches(query_name, table_name, batches):
        results = []
        for rows in batches:
            append_parquet_file(tmp_path, table_name, rows)
            results.append(
                collect_sorted_rows(QUERIES[query_name](spark, str(tmp_path), job))
            )
        return results

    return run_batches


def test_country_feed_quarantines_invalid_records_and_logs_batches(
    spark, awkward_dir, job, caplog
):
    with caplog.at_level("INFO", logger="placefeed"):
        QUERIES["country_feed"](spark, awkward_dir, job)
    invalid_sql = "SELECT partition_no, msg_offset, msg_value FROM topic_payloads WHERE day IS NULL"
    quarantined_df = feeds.quarantine_sink(spark, job).read().drop("reason", "batch_id")
    assert_rows(quarantined_df, select(awkward_dir, invalid_sql))
    assert "batch 0 received" in caplog.text


def test_every_record_is_either_accepted_or_quarantined(spark, awkward_dir, job):
    QUERIES["payload_rejects"](spark, awkward_dir, job)
    accepted_df = validation.accepted_records(spark, job.path("records"))
    quarantined_df = validation.quarantined_records(spark, job.path("records")).drop(
        "reason"
    )
    topic_df = read_table(spark, awkward_dir, "topic_records").where(
        col("topic") == "tweets"
    )
    assert_rows(accepted_df.union(quarantined_df), collect_sorted_rows(topic_df))


def test_published_results_include_all_keys_and_round_trip(spark, tables):
    results_df = QUERIES["publish_results"](spark, tables)
    expected_sql = """
        SELECT id, created_at, screen_name, text, hashtags, point, country, country_code, location
        FROM topic_payloads WHERE id IS NOT NULL AND country_code = 'UA'
    """
    assert_rows(results_df.drop("message"), select(tables, expected_sql))
    for row in results_df.collect():
        message = json.loads(row.message)
        assert list(message) == results_df.columns[:-1] and message["id"] == row.id


def test_console_preview_prints_all_rows_without_truncation(spark, tmp_path, capsys):
    locations = [f"{'far ' * 30}away {n}" for n in range(50)]
    payloads = [make_payload(post(1, location=location)) for location in locations]
    append_parquet_file(
        tmp_path,
        "topic_records",
        [topic_record(n, payload) for n, payload in enumerate(payloads)],
    )
    QUERIES["console_preview"](spark, str(tmp_path))
    title, _, *lines = capsys.readouterr().out.splitlines()
    assert title == "Batch 0" and [line.split(" | ")[-1] for line in lines] == locations


def test_viewer_prints_in_offset_order_and_is_idempotent(spark, tmp_path, job, capsys):
    seconds_by_offset = {1: -1, 2: 0, 4: -5, 7: 100, 8: 50}
    records = [
        topic_record(offset, "x" * 300, timestamp_at(seconds=n))
        for offset, n in seconds_by_offset.items()
    ]
    append_parquet_file(
        tmp_path,
        "topic_records",
        [*records, topic_record(5, None, timestamp_at(days=-1), partition=1)],
    )
    for _ in range(2):
        session_df = QUERIES["viewer_session"](
            spark, str(tmp_path), job, timestamp_at()
        )
        assert_rows(session_df, [(0, 2, 7, 9, 2, 2), (1, 6, 6, 6, 0, 0)])
    assert capsys.readouterr().out.splitlines() == [
        f"- '{'x' * 300}' tweets 2 1709510400000",
        f"- '{'x' * 300}' tweets 4 1709510395000",
    ]


def test_viewer_commits_offsets_printed_before_failure(
    spark, tmp_path, job, monkeypatch
):
    for offset in (3, 4):
        append_parquet_file(tmp_path, "topic_records", [topic_record(offset, None)])
    os.utime(tmp_path / "topic_records.parquet/part-000.parquet", (0, 0))
    topic = FolderTopic(str(tmp_path / "topic_records.parquet"), files_per_batch=1)
    offsets_table = subscriptions.group_offsets_table(spark, job)
    monkeypatch.setattr(
        viewer, "print_rows", Mock(side_effect=[None, OSError("made-up outage")])
    )
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        viewer.view_topic(topic, "group", offsets_table, timestamp_at(), 100, job)
    assert subscriptions.committed_offsets(offsets_table.read(), "group", topic) == {
        0: 4
    }


def test_forward_lines_assigns_increasing_offsets_in_input_order(spark, tmp_path, job):
    (tmp_path / "landed").mkdir()
    topic = FolderTopic(str(tmp_path / "topic"))
    expected_lines = []
    for file_names in (["z", "b"], ["a"]):
        for name in file_names:
            lines = [
                make_payload(post(n % 7, text=f"{name} {n // 14}")) for n in range(40)
            ]
            (tmp_path / "landed" / name).write_text("\n".join(lines))
            expected_lines += lines
            os.utime(
                tmp_path / "landed" / name, (len(expected_lines), len(expected_lines))
            )
        with settings_where_unset(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
            lines = stream_text(spark, str(tmp_path / "landed"))
            forward_lines(lines, lit(True), topic, job).awaitTermination()
    records = topic.read(spark).orderBy("msg_offset").collect()
    assert [record.msg_value.decode() for record in records] == expected_lines
    assert len({record.msg_offset for record in records}) == len(expected_lines)
    streamed_df = run_to_files(topic.stream(spark), job.stage("consumer"), "records")
    assert streamed_df.count() == len(expected_lines)


def test_topic_interval_is_half_open_and_formats_arbitrary_bytes(spark, tables):
    start = datetime(2024, 3, 8, 12, tzinfo=UTC)
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    expected = []
    for partition, offset, msg_time, value in select(
        tables,
        "SELECT partition_no, msg_offset, msg_time, msg_value FROM topic_payloads",
    ):
        if start <= msg_time < start + timedelta(seconds=100):
            text = None if value is None else value.decode(errors="replace")
            millis = (msg_time - epoch) // timedelta(milliseconds=1)
            expected.append((partition, offset, f"- '{text}' tweets {offset} {millis}"))
    assert expected
    assert_rows(QUERIES["topic_interval"](spark, tables), expected)


def test_restarted_subscription_does_not_reset_to_latest_offset(spark, tmp_path, job):
    before = timestamp_at(hours=1)
    after = timestamp_at(hours=3)
    records_by_start_time = {
        timestamp_at(hours=2): [
            topic_record(0, None, before),
            topic_record(0, None, before, partition=1),
        ],
        timestamp_at(hours=9): [
            topic_record(1, None, after),
            topic_record(2, None, before),
        ],
    }
    for start_time, records in records_by_start_time.items():
        append_parquet_file(tmp_path, "topic_records", records)
        delivered_df = QUERIES["start_at_latest"](spark, str(tmp_path), job, start_time)
    assert_rows(delivered_df, [(0, 1, after, None), (0, 2, before, None)])


def test_resuming_from_committed_offsets_does_not_redeliver_records(
    spark, awkward_dir, job
):
    QUERIES["resume_after_stop"](spark, awkward_dir, job)
    commits_df = subscriptions.group_offsets_table(spark, job).read()
    resumed_job = job.stage("again")
    topic = stored_topic(awkward_dir)
    subscriptions.resume_group(
        spark, topic, commits_df, "serving", resumed_job
    ).awaitTermination()
    assert subscriptions.delivered_records_sink(spark, resumed_job).read().count() == 0


def test_batch_log_counts_each_record_once_with_increasing_batch_ids(
    spark, tmp_path, job
):
    topic = FolderTopic(str(tmp_path / "topic_records.parquet"), files_per_batch=1)
    home_payload = make_payload(post(1))
    foreign_payload = make_payload(post(2, code="PL"))
    for records in (
        [
            topic_record(0, home_payload),
            topic_record(1, None),
            topic_record(0, foreign_payload, partition=1),
        ],
        [topic_record(2, home_payload), topic_record(0, home_payload, topic="other")],
    ):
        append_parquet_file(tmp_path, "topic_records", records)
        accounting.log_batches(topic.stream(spark), job).awaitTermination()

    log_sink = accounting.batch_log_sink(spark, job)
    log_sink.append(log_sink.read(), batch_id=1)
    assert_rows(log_sink.read(), [(0, 2, 1, 0), (1, 1, 0, 0), (0, 1, 1, 1)])
    assert_rows(
        accounting.partition_totals(log_sink.read()), [(0, 3, 2, 2), (1, 1, 0, 1)]
    )


def test_raw_archive_is_partitioned_by_date_and_replays_as_stream(
    spark, awkward_dir, job
):
    archived_df = QUERIES["raw_archive_replay"](spark, awkward_dir, job)
    assert Path(job.path("raw"), "ingest_date=2024-03-04").is_dir()
    replay_df = raw_archive.replay_archive(spark, job.path("raw")).select(
        *archived_df.columns
    )
    assert_rows(
        run_to_files(replay_df, job.stage("replay"), "lines"),
        collect_sorted_rows(archived_df),
    )


def test_landed_files_are_loaded_once_and_invalid_lines_quarantined(
    spark, tmp_path, job
):
    landing_dir = tmp_path / "landed"
    output_dir = job.path("store")
    landing_dir.mkdir()
    valid_payload = make_payload(post(1, text="ї"))
    bad_time_payload = make_payload(post(2, text=None, created_at="soon"))
    # The truncated payload and the limit notice are synthetic test data.
    files = [
        [valid_payload, "", " \t", valid_payload[:30]],
        [valid_payload, bad_time_payload, '{"limit": {"track": 3}}'],
    ]
    for file_no, lines in enumerate(files):
        (landing_dir / f"{file_no}.jsonl").write_text(
            "\n".join(lines), encoding="utf-8"
        )
        for _ in range(2):
            landed_files.load_lines(
                stream_text(spark, str(landing_dir)), output_dir, job
            ).awaitTermination()

    posts_df = landed_files.loaded_posts(spark, output_dir)
    assert (
        len(posts_df.columns) == 28
        and Path(output_dir, "output=posts", "day=2024-03-04").is_dir()
    )
    assert_rows(
        posts_df.select("id", "text", "day"),
        [(1, "ї", timestamp_at().date())] * 2 + [(2, None, None)],
    )
    assert_rows(
        landed_files.quarantined_lines(spark, output_dir),
        [("malformed", files[0][-1]), ("not_a_post", files[1][-1])],
    )


def test_archived_posts_match_post_archive_schema(spark, awkward_dir, job):
    archived_df = QUERIES["topic_to_archive"](spark, awkward_dir, job)
    expected_sql = """
        SELECT id, author_id, msg_time, created_at, text, screen_name, point, hashtags, lang
        FROM topic_payloads WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_time, partition_no, msg_offset) = 1
    """
    other_columns = (
        "author.screen_name",
        "coordinates.coordinates",
        "entities.hashtags",
        "lang",
    )
    actual_df = archived_df.select(
        "id", "author_id", "received_at", "created_at", "text", *other_columns
    )
    assert archived_df.dtypes == read_table(spark, awkward_dir, "post_archive").dtypes
    assert_rows(actual_df, select(awkward_dir, expected_sql))


def test_incrementally_built_archive_is_deduplicated_and_queryable(
    spark, tmp_path, job
):
    texts = [(1, "first"), (2, "second"), (1, "changed"), (3, "third")]
    records = [
        topic_record(n, make_payload(post(post_id, text=text)))
        for n, (post_id, text) in enumerate(texts)
    ]
    for batch in (records[:2], records[2:]):
        append_parquet_file(tmp_path, "topic_records", batch)
        archived_df = QUERIES["topic_to_archive"](spark, str(tmp_path), job)
    streamed_df = QUERIES["unique_posts_stream"](spark, job.folder)
    for posts_df in (archived_df, streamed_df):
        assert_rows(
            posts_df.select("id", "text"), [(1, "first"), (2, "second"), (3, "third")]
        )


def test_deduplication_keeps_first_across_partitions_with_native_operator(
    spark, tmp_path, job
):
    source_dir = str(tmp_path / "copies")
    num_keys = 5_000
    # Each partition has one row per key, and the partition with the earliest row varies by key.
    for min_key, min_sent in [(0, 10), (num_keys // 2, 0)]:
        duplicates_df = spark.range(4 * num_keys, numPartitions=4).selectExpr(
            f"{min_key} + id % {num_keys} AS key",
            f"{min_sent} + (id + id DIV {num_keys}) % 4 AS sent",
        )
        duplicates_df.write.parquet(source_dir, mode="append")
        deduplicated_df = deduplicate_keep_first(
            stream_parquet(spark, source_dir, duplicates_df.schema), "key", ["sent"]
        )
        query = append_files(deduplicated_df, job.path("firsts"), job)
        query.awaitTermination()
    expected = [
        (key, 10 if key < num_keys else 0) for key in range(num_keys + num_keys // 2)
    ]
    assert_rows(spark.read.parquet(job.path("firsts")), expected)
    assert [state.operatorName for state in query.lastProgress.stateOperators] == [
        "dedupe"
    ]


def test_quoted_lines_are_parsed_as_csv(spark, tables):
    expected = []
    for line_id, line in select(
        tables, "SELECT * FROM delimited_lines WHERE line <> ''"
    ):
        fields = {
            index: text for index, text in enumerate(next(csv.reader([line]))) if text
        }
        if fields.get(41) == "UA":
            expected.append((line_id, *map(fields.get, (15, 3, 55, 36, 40, 41, 18))))
    assert any("," in (row[2] or "") for row in expected)
    assert_rows(
        QUERIES["quoted_country_feed"](spark, tables).drop("event_time"), expected
    )


def test_profiles_can_be_upserted_to_jdbc_table(spark, awkward_dir, tmp_path, job):
    table = JdbcTable(
        spark, embedded_database(spark, tmp_path), "profiles", profiles.PROFILES_LAYOUT
    )
    profiles.upsert_profiles(
        stored_topic(awkward_dir).stream(spark), table, job
    ).awaitTermination()
    assert_matches_statement(
        table.read(), awkward_dir, load_statements()["author_profile_upsert"]
    )


@pytest.mark.parametrize(("interval", "still_running"), [(None, 0), ("1 second", 2)])
def test_backfill_waits_only_for_bounded_streams(
    spark, awkward_dir, job, monkeypatch, interval, still_running
):
    active_queries = []
    original_upsert = FolderTable.upsert

    def upsert_and_stop_streams(table, df):
        active_queries.extend(spark.streams.active)
        original_upsert(table, df)
        for query in active_queries:
            query.processAllAvailable()
            query.stop()

    monkeypatch.setattr(FolderTable, "upsert", upsert_and_stop_streams)
    serving_df = QUERIES["serving_table_upkeep"](
        spark, awkward_dir, replace(job, interval=interval)
    )
    assert_matches_statement(
        serving_df, awkward_dir, load_statements()["serving_table_upkeep"]
    )
    assert len(active_queries) == still_running


def test_late_posts_are_written_to_side_output_once(spark, awkward_dir, job):
    QUERIES["late_posts_stream"](spark, awkward_dir, job)
    late_posts_df = BatchFolderSink(
        spark, job.path("late_posts"), volume.LATE_POST_SCHEMA
    ).read()
    is_late = "timezone('UTC', received_at) - hour_start > INTERVAL 70 MINUTE"
    assert_rows(
        late_posts_df.select("id"),
        select(awkward_dir, f"SELECT id FROM posts WHERE {is_late}"),
    )


def test_watermark_closes_expired_windows(spark, tmp_path, job):
    counts_table = FolderTable(spark, job.path("counts"), volume.WINDOW_COUNTS_LAYOUT)
    latest_post = post(2, timestamp_at(hours=9))
    for posts in (
        [post(1), latest_post],
        [latest_post],
        [post(3), post(4, timestamp_at(hours=8, minutes=30))],
    ):
        append_parquet_file(tmp_path, "post_archive", posts)
        archive_df = stream_table(spark, str(tmp_path), "post_archive")
        query = volume.count_in_windows(
            archive_df, counts_table, job, slide="1 hour", horizon="1 hour"
        )
        query.awaitTermination()
    expected = [(timestamp_at(hours=hour), 1) for hour in (0, 8, 9)]
    assert_rows(counts_table.read().select("window_start", "posts"), expected)


def test_late_post_merges_two_sessions(after_each_batch):
    batches = [post(1), post(2, timestamp_at(hours=1))], [
        post(3, timestamp_at(minutes=30), in_reply_to_status_id=1)
    ]
    assert after_each_batch("author_sessions_stream", "post_archive", batches) == [
        [
            (1, timestamp_at(), timestamp_at(), 1, 0),
            (1, timestamp_at(hours=1), timestamp_at(hours=1), 1, 0),
        ],
        [(1, timestamp_at(), timestamp_at(hours=1), 3, 1)],
    ]


def test_sessions_count_duplicate_and_edge_case_posts_at_most_once(after_each_batch):
    large_id = 2**62 + 1
    first_post = post(1, author=large_id)
    reply = post(2, timestamp_at(minutes=30), large_id, in_reply_to_status_id=1)
    incomplete_posts = [post(3, author=None), post(4, author=large_id, created_at=None)]
    batches = (
        [
            first_post,
            first_post,
            post(5, author=large_id - 1, text=None),
            *incomplete_posts,
        ],
        incomplete_posts,
        [first_post, reply],
    )
    other_session = (large_id - 1, timestamp_at(), timestamp_at(), 1, 0)
    assert after_each_batch("author_sessions_stream", "post_archive", batches) == [
        [other_session, (large_id, timestamp_at(), timestamp_at(), 1, 0)],
        [other_session, (large_id, timestamp_at(), timestamp_at(), 1, 0)],
        [other_session, (large_id, timestamp_at(), timestamp_at(minutes=30), 2, 1)],
    ]


def test_session_updates_use_one_sort_and_one_shuffle(
    spark, awkward_dir, job, monkeypatch
):
    table = FolderTable(spark, job.path("sessions"), sessions.SESSIONS_LAYOUT)
    plans, original_upsert = [], table.upsert

    def capture_plan_and_upsert(df, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_upsert(df, **options)

    monkeypatch.setattr(table, "upsert", capture_plan_and_upsert)
    archive_df = stream_table(spark, awkward_dir, "post_archive")
    sessions.track_sessions(archive_df, table, job).awaitTermination()
    assert [(plan.count("Sort ["), plan.count("Exchange")) for plan in plans] == [
        (1, 1)
    ]
    assert_matches_statement(
        table.read(), awkward_dir, load_statements()["author_sessions_stream"]
    )


def test_population_map_removes_cells_below_account_threshold(after_each_batch):
    origin, destination = [0.1, 0.1], [9.0, 9.0]
    batches = (
        [post(n, timestamp_at(days=n), author=n, point=origin) for n in range(4)],
        [
            post(4, timestamp_at(days=5), author=3, point=destination),
            post(5, timestamp_at(days=-1), author=0, point=destination),
        ],
        [post(6, timestamp_at(days=6), author=1, point=destination)],
    )
    assert after_each_batch("population_map_stream", "post_archive", batches) == [
        [(0, 0, 4, date(2024, 3, 7))],
        [(0, 0, 3, date(2024, 3, 6))],
        [],
    ]


def test_hashtag_breakout_is_emitted_at_fifth_account_and_updated_by_late_post(
    after_each_batch,
):
    posts = [
        post(n, timestamp_at(minutes=n), author=n, tags=["x"])
        for n in (1, 2, 3, 4, 9, 0)
    ]
    batches = posts[:4], posts[4:5], posts[5:]
    assert after_each_batch("hashtag_breakouts_stream", "post_archive", batches) == [
        [],
        [("x", timestamp_at(minutes=1), timestamp_at(minutes=9), 480)],
        [("x", timestamp_at(), timestamp_at(minutes=4), 240)],
    ]


def test_earlier_duplicate_moves_post_to_correct_sentiment_hour(
    tmp_path, after_each_batch
):
    write_tables(
        tmp_path, sentiment_lexicon=[{"entry_id": 1, "term": "good", "weight": 2}]
    )
    batches = (
        [
            topic_record(
                0,
                make_payload(post(1, timestamp_at(hours=5), text="good")),
                sent=timestamp_at(days=1),
            )
        ],
        [topic_record(1, make_payload(post(1, text="good good")))],
    )
    assert after_each_batch("sentiment_stream", "topic_records", batches) == [
        [(timestamp_at(hours=5), 1, 1, 0, 2.0)],
        [(timestamp_at(), 1, 1, 0, 4.0)],
    ]


def test_hourly_sentiment_uses_only_native_state_operators(spark, awkward_dir, job):
    sentiment_table = FolderTable(
        spark, job.path("hours"), hourly_mood.HOURLY_SENTIMENT_LAYOUT
    )
    lexicon_df = read_table(spark, awkward_dir, "sentiment_lexicon")
    query = hourly_mood.track_hourly_sentiment(
        stored_topic(awkward_dir).stream(spark), lexicon_df, sentiment_table, job
    )
    query.awaitTermination()
    assert_matches_statement(
        sentiment_table.read(), awkward_dir, load_statements()["sentiment_stream"]
    )
    assert {state.operatorName for state in query.lastProgress.stateOperators} == {
        "stateStoreSave"
    }


def test_sentiment_counts_duplicate_and_edge_case_posts_at_most_once(
    tmp_path, after_each_batch
):
    write_tables(
        tmp_path, sentiment_lexicon=[{"entry_id": 1, "term": "good", "weight": 2}]
    )
    first_record = topic_record(0, make_payload(post(2**62 + 1, text="good")))
    duplicates = [
        topic_record(n, make_payload(post(2**62 + 1, timestamp_at(hours=n))))
        for n in range(10, 60)
    ]
    edge_case_posts = [
        post(2**62, text=None),
        post(None, text="good"),
        post(3, created_at="soon"),
    ]
    edge_case_records = [
        topic_record(n, make_payload(row)) for n, row in enumerate(edge_case_posts, 1)
    ]
    batches = (
        [first_record, first_record, *duplicates[:25], *edge_case_records],
        [topic_record(9, None)],
        [first_record, *duplicates[25:]],
    )
    results = after_each_batch("sentiment_stream", "topic_records", batches)
    assert results == [[(timestamp_at(), 2, 1, 0, 1.0)]] * 3


@pytest.mark.parametrize("keys_recur", [True, False])
def test_summary_emits_only_changed_rows_per_batch(spark, tmp_path, job, keys_recur):
    source_dir = str(tmp_path / "numbers")
    emitted = []
    large_value = 2**62 + 1
    first_batch = [("a", 5), ("a", 5), ("a", 7), ("b", large_value), (None, 1)]
    for batch in (
        first_batch,
        [("a", 3), ("b", large_value), ("b", large_value + 1), (None, 0)],
    ):
        input_df = create_df(spark, "key string, number long", batch)
        input_df.repartition(3).write.parquet(source_dir, mode="append")
        stream_df = stream_parquet(spark, source_dir, input_df.schema)
        changes_df = emit_summary_changes(
            stream_df, "key", lambda rows: [min(rows)], keys_recur=keys_recur
        )
        output_mode = "append" if keys_recur else "update"
        query = for_each_batch(
            changes_df,
            lambda batch_df, _: emitted.append(collect_sorted_rows(batch_df)),
            job,
            output_mode,
        )
        query.awaitTermination()
    assert emitted == [
        [(None, 1, 1), ("a", 5, 1), ("b", large_value, 1)],
        [(None, 0, 1), (None, 1, -1), ("a", 3, 1), ("a", 5, -1)],
    ]


def test_summary_values_are_passed_to_pandas_as_single_column(spark, empty_dir):
    posts_df = stream_table(spark, empty_dir, "post_archive")
    input_df = posts_df.select("author_id", "id", "reply_count", "quote_count")
    changes_df = emit_summary_changes(input_df, "author_id", lambda rows: [max(rows)])
    assert changes_df._jdf.queryExecution().analyzed().child().output().size() == 2


def test_starting_stream_preserves_session_config(spark, empty_dir):
    original_conf = spark.conf.getAll
    QUERIES["unique_posts_stream"](spark, empty_dir)
    assert spark.conf.getAll == original_conf
