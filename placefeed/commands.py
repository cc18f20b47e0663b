"""Pipeline commands that connect each job to its configured sources and sinks.

Each command returns a running streaming query, a DataFrame to display, or None.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from placefeed.filesystem import list_directory
from placefeed.job import Job
from placefeed.plans.archive.retention import Archives, enforce_retention
from placefeed.plans.serving.loads import backfill_table, rebuild_table
from placefeed.schema import TABLES
from placefeed.settings import Settings, SettingsError
from placefeed.sinks.folder_table import FolderTable
from placefeed.sinks.keyed import KeyedTable
from placefeed.sources.files import read_parquet
from placefeed.streaming.consume.accounting import log_batches
from placefeed.streaming.consume.archiving import archive_topic
from placefeed.streaming.consume.preview import preview_rows, show_batches
from placefeed.streaming.consume.results import republish_flat
from placefeed.streaming.consume.subscriptions import (
    group_offsets_table,
    resume_group,
    subscribe_at,
)
from placefeed.streaming.consume.validation import validate_records
from placefeed.streaming.consume.viewer import view_topic
from placefeed.streaming.ingest.delimited import parse_delimited_posts
from placefeed.streaming.ingest.landed_files import load_lines
from placefeed.streaming.ingest.producer import forward_lines
from placefeed.streaming.ingest.raw_archive import archive_lines
from placefeed.streaming.runner import append_files
from placefeed.streaming.serve.deletions import apply_deletions
from placefeed.streaming.serve.end_to_end import run_all_stages
from placefeed.streaming.serve.feeds import serve_topic


def produce(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Publish landed payloads to the topic, filtered by bounding box, keywords or sampling."""
    lines_df = settings.feed(spark)
    feed_filter = settings.feed_filter()
    paths = settings.feed_paths()
    return forward_lines(
        lines_df, feed_filter, settings.topic(), settings.job("produce"), paths
    )


def archive_raw(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Write every landed line to a raw archive partitioned by day."""
    job = settings.job("archive_raw")
    return archive_lines(settings.feed(spark), job.path("raw"), job)


def load_posts(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Parse landed lines into a typed post store, and quarantine those that are not posts."""
    job = settings.job("load_posts")
    return load_lines(settings.feed(spark), job.path("store"), job)


def load_delimited(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Load the configured country's posts from landed delimited lines."""
    job = settings.job("load_delimited")
    lines_df = settings.feed(spark, "delimited_lines")
    format_options = settings.separator, settings.positions, settings.quote
    posts_df = parse_delimited_posts(lines_df, settings.country_code, *format_options)
    return append_files(posts_df, job.path("posts"), job)


def serve(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Stream the configured country's posts from the topic into the serving table."""
    records_df = settings.topic().stream(spark)
    table = settings.table(spark)
    return serve_topic(
        records_df, settings.country_filter(), table, settings.job("serve")
    )


def preview(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Stream the configured country's posts from the topic to the console."""
    preview_df = preview_rows(settings.topic().stream(spark), settings.country_code)
    return show_batches(
        preview_df, settings.job("preview"), limit=settings.preview_rows
    )


def subscribe(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Subscribe to the topic at its latest offsets and store new records."""
    return subscribe_at(
        spark, settings.topic(), datetime.now(UTC), settings.job("subscribe")
    )


def view(spark: SparkSession, settings: Settings) -> None:
    """Join the consumer group at the latest offsets, print records for a set time, and commit."""
    now = datetime.now(UTC)
    offsets_table = group_offsets_table(spark, settings.job("groups"))
    job = _get_consumer_group_job(settings, "view").stage(f"{now:%Y%m%dT%H%M%S%f}")
    group_id = settings.kafka_group_id
    duration_seconds = settings.view_seconds
    view_topic(settings.topic(), group_id, offsets_table, now, duration_seconds, job)


def resume(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Resume the consumer group from its committed offsets and store the unread records."""
    topic = settings.topic()
    group_id = settings.kafka_group_id
    offsets_table = group_offsets_table(spark, settings.job("groups"))
    # Each `view` run advances the group's offsets, so use a new job with its own starting offsets.
    view_count = len(
        list_directory(spark, _get_consumer_group_job(settings, "view").folder)
    )
    job = _get_consumer_group_job(settings, "resume").stage(f"after-view-{view_count}")
    return resume_group(
        spark, topic, offsets_table.read(), group_id, job, offsets_table
    )


def republish(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Publish the configured country's posts to the results topic as flat JSON."""
    records_df = settings.topic().stream(spark)
    results_topic = settings.topic(settings.kafka_results_topic)
    return republish_flat(
        records_df, results_topic, settings.job("republish"), settings.country_code
    )


def validate(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Validate the topic's records, accepting valid ones and quarantining the rest."""
    job = settings.job("validate")
    return validate_records(settings.topic().stream(spark), job.path("records"), job)


def archive_posts(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Append the topic's posts to the typed archive used by analytical queries."""
    records_df = settings.topic().stream(spark)
    path = settings.required("archive_path")
    return archive_topic(records_df, path, settings.job("archive_posts"))


def account(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Log per-partition counts of records read and retained in each micro-batch."""
    records_df = settings.topic().stream(spark)
    return log_batches(records_df, settings.job("account"), settings.country_code)


def delete_withdrawn(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Apply the feed's post deletion notices to the serving table."""
    table = _get_id_keyed_table(spark, settings, "delete")
    return apply_deletions(
        settings.feed(spark), table, settings.job("delete_withdrawn")
    )


def reset_table(spark: SparkSession, settings: Settings) -> None:
    """Drop the serving table and recreate it empty."""
    settings.table(spark).recreate()


def list_superseded(spark: SparkSession, settings: Settings) -> None:
    """Print a file-based serving table's superseded subdirectories, which can be deleted."""
    table = settings.table(spark)
    if not isinstance(table, FolderTable):
        raise SettingsError("only a table under tables_folder has subfolders")
    for subdir in table.files.superseded():
        print(f"{table.path}/{subdir}")


def trim_archives(spark: SparkSession, settings: Settings) -> DataFrame:
    """Update the feed and post archives, removing expired days and deleted posts."""
    archives = Archives.under(spark, f"{settings.required('tables_folder')}/archives")
    lines_df = read_parquet(spark, settings.required("feed_path"), TABLES["feed_lines"])
    as_of = settings.as_of or datetime.now(UTC).date()
    archives.catch_up(
        lines_df, settings.archive(spark), as_of - timedelta(days=settings.keep_days)
    )
    return enforce_retention(archives, as_of, settings.keep_days).orderBy(
        "store", "received_day"
    )


def rebuild(spark: SparkSession, settings: Settings) -> None:
    """Drop the serving table and reload the configured country's posts from the archive."""
    rebuild_table(
        settings.archive(spark), settings.table(spark, "rebuild"), settings.country_code
    )


def backfill(spark: SparkSession, settings: Settings) -> DataFrame:
    """Upsert archived posts that are missing or outdated in the serving table."""
    table = _get_id_keyed_table(spark, settings, "backfill")
    outcomes_df = backfill_table(settings.archive(spark), table, settings.country_code)
    return outcomes_df.groupBy("outcome").count()


def dashboard(spark: SparkSession, settings: Settings) -> DataFrame:
    """Process newly landed lines through the topic and serving table into daily metrics."""
    return run_all_stages(spark, settings).orderBy("day")


COMMANDS = (
    produce,
    archive_raw,
    load_posts,
    load_delimited,
    serve,
    preview,
    subscribe,
    view,
    resume,
    republish,
    validate,
    archive_posts,
    account,
    delete_withdrawn,
    reset_table,
    list_superseded,
    trim_archives,
    rebuild,
    backfill,
    dashboard,
)


def _get_consumer_group_job(settings: Settings, name: str) -> Job:
    return settings.job(
        f"{name}/{settings.kafka_input_topic}/{settings.kafka_group_id}"
    )


def _get_id_keyed_table(
    spark: SparkSession, settings: Settings, writer: str
) -> KeyedTable:
    if settings.table_key != "id":
        raise SettingsError("this job needs table_key = id")
    return settings.table(spark, writer)
