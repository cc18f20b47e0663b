"""Maintain one named serving table from the live feed, deletion notices and a backfill."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from placefeed.defaults import HOME_COUNTRY
from placefeed.job import Job
from placefeed.operators.selection import in_country
from placefeed.plans.serving.loads import backfill_table
from placefeed.schema import SERVING_BY_ID
from placefeed.sinks.folder_table import FolderTable
from placefeed.sources.files import read_table, stream_table
from placefeed.sources.topics import stored_topic
from placefeed.streaming.serve.deletions import apply_deletions
from placefeed.streaming.serve.feeds import serve_topic


def maintain_serving_table(
    table: FolderTable,
    records: DataFrame,
    lines: DataFrame,
    archive: DataFrame,
    job: Job,
    country: str = HOME_COUNTRY,
) -> None:
    """Concurrently insert the topic's `records`, apply the deletions in `lines` and backfill.

    Deletions take precedence over the backfill, which takes precedence over the stream, so the
    result does not depend on write order. If one writer fails, the others are stopped.
    """
    with ExitStack() as stack:
        serving_query = serve_topic(
            records, in_country(country), table, job.stage("serve")
        )
        stack.callback(serving_query.stop)
        deletion_query = apply_deletions(lines, table, job.stage("delete"))
        stack.callback(deletion_query.stop)

        def await_streams() -> None:
            while not all(
                [query.awaitTermination(1) for query in (serving_query, deletion_query)]
            ):
                continue

        # Bounded streams write first, or they would also read and rewrite the backfilled rows.
        backfill_table(archive, table, country, None if job.interval else await_streams)
        await_streams()
    table.files.purge()


def serving_table_upkeep(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Apply the feed, deletions and a backfill to one table, and read it back by name."""
    job = job or Job.new(spark)
    table = FolderTable(spark, job.path("serving"), SERVING_BY_ID, name="served_posts")
    table.create(read_table(spark, data_dir, "serving_by_id"))
    records = stored_topic(data_dir).stream(spark)
    lines = stream_table(spark, data_dir, "feed_lines")
    maintain_serving_table(
        table, records, lines, read_table(spark, data_dir, "post_archive"), job
    )
    return spark.table(table.name)
