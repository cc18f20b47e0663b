"""Apply the feed's deletion notices to the serving table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from placefeed.job import Job
from placefeed.operators.parsing import extract_deleted_ids
from placefeed.schema import SERVING_BY_ID
from placefeed.sinks.folder_table import FolderTable
from placefeed.sinks.keyed import KeyedTable
from placefeed.sources.files import read_table, stream_table
from placefeed.streaming.runner import for_each_batch


def apply_deletions(lines: DataFrame, table: KeyedTable, job: Job) -> StreamingQuery:
    """Apply deletion notices to an id-keyed table. A deleted post is not reinserted if resent."""
    table.create()
    return for_each_batch(
        extract_deleted_ids(lines), lambda ids, _: table.delete(ids.distinct()), job
    )


def serving_deletions(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Remove the posts named by deletion notices from the serving table, and return the table."""
    job = job or Job.new(spark)
    table = FolderTable(
        spark, job.path("serving"), SERVING_BY_ID, name="serving_deletions"
    )
    table.create(read_table(spark, data_dir, "serving_by_id"))
    apply_deletions(
        stream_table(spark, data_dir, "feed_lines"), table, job
    ).awaitTermination()
    table.files.purge()
    return table.read()
