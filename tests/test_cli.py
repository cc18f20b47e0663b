"""End-to-end tests that run full deployments through the CLI."""

import os
import shutil
import signal
import threading
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from placefeed import commands
from placefeed.catalog import QUERIES
from placefeed.cli import main, run_until_stopped
from placefeed.operators.parsing import extract_deleted_ids
from placefeed.plain_sql import load_statements
from placefeed.settings import Settings
from placefeed.sources.files import read_table
from placefeed.storage import read_stored
from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_matches_statement, assert_rows, run_statement, select
from tests.databases import embedded_database
from tests.samples import (
    append_parquet_file,
    timestamp_at,
    format_feed_timestamp,
    make_payload,
    post,
    topic_record,
)


@pytest.fixture
def settings_file(spark, tmp_path, awkward_dir):
    """Write a settings file with file-backed topics and a JDBC serving table, and return its path."""
    database = embedded_database(spark, tmp_path)
    config = {
        "job_folder": tmp_path / "jobs",
        "feed_path": f"{awkward_dir}/feed_lines.parquet",
        "archive_path": f"{awkward_dir}/post_archive.parquet",
        "topics_folder": tmp_path,
        "rdbms_url": database.url,
        "rdbms_driver": database.driver_class,
        "rdbms_connections": database.connections,
    }
    path = tmp_path / "settings.ini"
    lines = [f"{name} = {value}" for name, value in config.items()]
    path.write_text("\n".join(["[DEFAULT]", *lines]))
    return str(path)


@pytest.fixture
def filled_topic(tmp_path, awkward_dir):
    (tmp_path / "tweets").symlink_to(f"{awkward_dir}/topic_records.parquet")


@pytest.mark.parametrize(
    ("key", "stored", "query"),
    [
        ("event_time", "serving_by_time", "country_feed"),
        ("id", "serving_by_id", "country_feed_by_id"),
    ],
)
def test_serve_loads_jdbc_table_incrementally(
    spark, tmp_path, awkward_dir, settings_file, key, stored, query
):
    table = Settings.load(settings_file, {"table_key": key}).table(spark)
    table.recreate(read_table(spark, awkward_dir, stored))
    (tmp_path / "tweets").symlink_to(tmp_path / "topic_records.parquet")
    records = generate_edge_case_tables()["topic_records"]
    for batch in (records[1::2], records[::2], records[1::2]):
        append_parquet_file(tmp_path, "topic_records", batch)
        main(["serve", settings_file, "--table-key", key])
    assert_matches_statement(table.read(), awkward_dir, load_statements()[query])

    main(["reset-table", settings_file, "--table-key", key])
    assert table.read().count() == 0


def test_all_stages_run_from_one_settings_file(
    spark, tmp_path, awkward_dir, settings_file
):
    main(["dashboard", settings_file, "--table-key", "id"])
    metrics_df = read_stored(spark, str(tmp_path / "jobs/dashboard/daily_figures"))
    assert_matches_statement(
        metrics_df, awkward_dir, load_statements()["feed_to_dashboard"]
    )


def test_rebuilds_jdbc_table(spark, awkward_dir, settings_file):
    table = Settings.load(settings_file).table(spark)
    table.recreate(read_table(spark, awkward_dir, "serving_by_time"))
    main(["rebuild", settings_file])
    assert_matches_statement(
        table.read(), awkward_dir, load_statements()["serving_table_rebuild"]
    )


def test_deletes_from_and_backfills_jdbc_table(spark, awkward_dir, settings_file):
    table = Settings.load(settings_file, {"table_key": "id"}).table(spark)
    table.recreate(read_table(spark, awkward_dir, "serving_by_id"))
    main(["delete-withdrawn", settings_file, "--table-key", "id"])
    assert_matches_statement(
        table.read(), awkward_dir, load_statements()["serving_deletions"]
    )

    table.recreate(read_table(spark, awkward_dir, "serving_by_id"))
    main(["backfill", settings_file, "--table-key", "id"])
    backfill_sql = f"SELECT * EXCLUDE (outcome) FROM ({load_statements()['serving_backfill_upsert']})"
    assert_matches_statement(table.read(), awkward_dir, backfill_sql)


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (["--box=-1,-1,1,1"], [0]),
        (["--select-by", "terms", "--terms", "#sea"], [1]),
        (["--select-by", "sample", "--sample-fraction", "1"], [0, 1]),
    ],
)
def test_produces_from_text_files(spark, tmp_path, selection, expected):
    payloads = [
        make_payload(post(1, point=[0.5, 0.5])),
        make_payload(post(2, tags=["Sea"])),
    ]
    (tmp_path / "landed").mkdir()
    (tmp_path / "landed/first.jsonl").write_text("\n".join(payloads))
    source_args = [
        f"--feed-path={tmp_path}/landed",
        "--feed-format=text",
        f"--job-folder={tmp_path}",
    ]
    main(
        [
            "produce",
            *source_args,
            f"--topics-folder={tmp_path}",
            "--kafka-input-topic=sea",
            *selection,
        ]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "sea")).select(
            "topic", "msg_key", "msg_value"
        ),
        [("sea", None, payloads[i].encode()) for i in expected],
    )


def test_loads_delimited_lines_with_custom_layout(spark, tmp_path):
    (tmp_path / "landed").mkdir()
    (tmp_path / "landed/first.tsv").write_text(
        f"{format_feed_timestamp(timestamp_at())}\tPL\thello, there\nsoon\tUA\n\n"
    )
    source_args = [
        f"--feed-path={tmp_path}/landed",
        "--feed-format=text",
        f"--job-folder={tmp_path}",
    ]
    layout_args = [
        r"--separator=\t",
        "--positions=country_code:1,text:2",
        "--country-code=PL",
    ]
    main(["load-delimited", *source_args, *layout_args])
    posts_df = spark.read.parquet(str(tmp_path / "load_delimited/posts"))
    assert_rows(
        posts_df.select("event_time", "text", "country"),
        [(timestamp_at(), "hello, there", None)],
    )


@pytest.mark.parametrize(
    ("command", "output", "rows"),
    [
        ("archive-raw", "jobs/archive_raw/raw", "feed_lines"),
        (
            "load-posts",
            "jobs/load_posts/store",
            r"feed_lines WHERE regexp_matches(payload, '\S')",
        ),
        ("validate", "jobs/validate/records", "topic_payloads"),
        (
            "account",
            "jobs/account/log",
            "(SELECT DISTINCT partition_no FROM topic_payloads)",
        ),
        (
            "republish",
            "tweets_results",
            "topic_payloads WHERE id > 0 AND country_code = 'UA'",
        ),
    ],
)
@pytest.mark.usefixtures("filled_topic")
def test_commands_write_expected_row_counts(
    spark, tmp_path, awkward_dir, settings_file, command, output, rows
):
    main([command, settings_file])
    row_count = spark.read.parquet(str(tmp_path / output)).count()
    assert [(row_count,)] == select(awkward_dir, f"SELECT count(*) FROM {rows}")


@pytest.mark.usefixtures("filled_topic")
def test_tail_prints_records_in_time_range(settings_file, capsys):
    main(["tail", settings_file, "--start", "2024-03-08T12:00:00", "--seconds", "1"])
    assert (
        """- '{"id": 1, "text": "�' tweets 0 1709899200000""" in capsys.readouterr().out
    )


@pytest.mark.usefixtures("filled_topic")
def test_stream_stops_gracefully_on_sigterm(spark, settings_file):
    query = commands.preview(
        spark, Settings.load(settings_file, {"trigger_interval": "1 second"})
    )
    query.processAllAvailable()
    threading.Timer(0.5, os.kill, [os.getpid(), signal.SIGTERM]).start()
    run_until_stopped(query)
    assert not query.isActive and query.exception() is None


@pytest.mark.usefixtures("filled_topic")
def test_removing_superseded_folders_purges_deleted_posts(
    spark, tmp_path, settings_file, capsys
):
    folder_table_args = [
        settings_file,
        "--rdbms-url=",
        f"--tables-folder={tmp_path}",
        "--table-key=id",
    ]
    for command in ("serve", "delete-withdrawn", "list-superseded"):
        main([command, *folder_table_args])
    for folder in capsys.readouterr().out.splitlines():
        shutil.rmtree(folder.removeprefix("file:"))

    files = map(str, (tmp_path / "posts").rglob("*.parquet"))
    on_disk_df = spark.read.parquet(*files).filter("event_time IS NOT NULL")
    deleted_ids_df = extract_deleted_ids(
        spark.read.parquet(Settings.load(settings_file).feed_path)
    )
    assert on_disk_df.count() > 0 and on_disk_df.join(deleted_ids_df, "id").count() == 0


def test_consumer_group_starts_at_latest_and_resumes_from_committed_offsets(
    spark, tmp_path, capsys
):
    (tmp_path / "tweets").symlink_to(tmp_path / "topic_records.parquet")
    cli_args = [
        f"--job-folder={tmp_path}",
        f"--topics-folder={tmp_path}",
        "--kafka-group-id=mine",
    ]
    append_parquet_file(tmp_path, "topic_records", [topic_record(0, "old")])
    main(["subscribe", *cli_args])
    main(["view", *cli_args, "--view-seconds=3"])
    append_parquet_file(
        tmp_path,
        "topic_records",
        [topic_record(1, make_payload(post(7)), timestamp_at(days=36_500))],
    )
    for command, folder in (("subscribe", "."), ("resume", "tweets/mine/after-view-1")):
        main([command, *cli_args])
        delivered_df = spark.read.parquet(f"{tmp_path}/{command}/{folder}/delivered")
        assert_rows(delivered_df.select("msg_offset", "id"), [(1, 7)])
    assert capsys.readouterr().out == ""


def test_trim_archives_prints_daily_retention_report(
    tmp_path, awkward_dir, settings_file, capsys
):
    main(
        [
            "trim-archives",
            settings_file,
            f"--tables-folder={tmp_path}",
            "--as-of=2024-03-25",
        ]
    )
    _, expected = run_statement(awkward_dir, load_statements()["archive_retention"])
    lines = capsys.readouterr().out.splitlines()[1:]
    assert lines == [" | ".join(map(str, row)) for row in expected]


def test_second_producer_on_same_topic_raises(tmp_path, settings_file):
    main(["produce", settings_file])
    with pytest.raises(FileExistsError, match="not written by the job"):
        main(["produce", settings_file, f"--job-folder={tmp_path}/other"])


def test_corrupt_source_fails_job(tmp_path, settings_file):
    (tmp_path / "tweets").mkdir()
    (tmp_path / "tweets/part-0.parquet").write_text(
        "made up for the test, and not Parquet"
    )
    with pytest.raises(StreamingQueryException):
        main(["serve", settings_file])


def test_queries_are_listed_documented_and_run_by_name(
    spark, tmp_path, data_dir, capsys
):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"`{name}`" not in readme] == []

    main(["query", "partition_ends", data_dir, "--output", str(tmp_path / "ends")])
    end_offsets_df = spark.read.parquet(str(tmp_path / "ends"))
    assert_matches_statement(
        end_offsets_df, data_dir, load_statements()["partition_ends"]
    )
