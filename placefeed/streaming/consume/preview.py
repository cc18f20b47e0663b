"""Stream one country's posts to the console. `placefeed preview` runs this until stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from placefeed import defaults
from placefeed.job import Job
from placefeed.operators.flattening import FLAT_PATHS, flatten_posts
from placefeed.operators.parsing import parse_country_payloads
from placefeed.sinks.batch_folders import BatchFolderSink
from placefeed.sinks.console import print_rows
from placefeed.sources.topics import stored_topic
from placefeed.streaming.runner import for_each_batch


def preview_rows(records: DataFrame, country: str = defaults.HOME_COUNTRY) -> DataFrame:
    """Filter payloads by country, flatten them and drop `text`, without further validation."""
    return flatten_posts(parse_country_payloads(records, country, FLAT_PATHS)).drop(
        "text"
    )


def show_batches(
    stream: DataFrame,
    job: Job,
    sink: BatchFolderSink | None = None,
    limit: int | None = None,
) -> StreamingQuery:
    """Print each batch untruncated, up to `limit` rows if set, and optionally write it to `sink`.

    Spark's built-in console sink would collect the entire batch on the driver.
    """

    def print_batch(batch: DataFrame, batch_id: int) -> None:
        rows = sink.append(batch, batch_id) if sink else batch
        print(f"Batch {batch_id}")
        print_rows(rows, limit)

    return for_each_batch(
        stream, print_batch, job, own_outputs=[sink.path] if sink else []
    )


def console_preview(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Stream the home country's posts to the console and return all emitted rows."""
    job = job or Job.new(spark)
    rows = preview_rows(stored_topic(data_dir).stream(spark))
    sink = BatchFolderSink(spark, job.path("transcript"), rows.schema)
    show_batches(rows, job, sink).awaitTermination()
    return sink.read().drop("batch_id")
