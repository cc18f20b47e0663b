"""End-to-end pipeline: landed feed, topic, serving table, dashboard metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from placefeed.functions.times import utc_day
from placefeed.job import Job
from placefeed.operators.records import origin_order
from placefeed.operators.selection import BOX_PATHS, not_outside
from placefeed.settings import Settings
from placefeed.sources.files import table_path
from placefeed.storage import store
from placefeed.streaming.ingest.producer import forward_lines
from placefeed.streaming.serve.feeds import serve_topic


def compute_daily_metrics(serving_df: DataFrame) -> DataFrame:
    """Return post, author and geotagged post counts and first and last event times per UTC day."""
    return serving_df.groupBy(utc_day("event_time").alias("day")).agg(
        count("*").alias("posts"),
        count_distinct("screen_name").alias("authors"),
        count("coordinates").alias("with_point"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def run_all_stages(spark: SparkSession, settings: Settings) -> DataFrame:
    """Process the data that has landed since the last run, and return the daily metrics.

    Each stage processes its backlog from its own checkpoint before the next starts. The bounding
    box is only a coarse prefilter: payloads without coordinates pass it, and the country filter is
    applied downstream. Posts are deduplicated, keeping the record that landed first.
    """
    job = Job(settings.job_folder).stage("dashboard")
    topic = settings.topic()
    table = settings.table(spark)
    forward_lines(
        settings.feed(spark),
        not_outside(settings.box),
        topic,
        job.stage("produce"),
        BOX_PATHS,
    ).awaitTermination()
    serve_topic(
        topic.stream(spark),
        settings.country_filter(),
        table,
        job.stage("serve"),
        origin_order(),
    ).awaitTermination()
    return store(
        compute_daily_metrics(table.read()),
        job.path("daily_figures"),
        name="daily_figures",
    )


def feed_to_dashboard(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Run the feed through the topic and the serving table, and return the daily metrics."""
    job = job or Job.new(spark)
    settings = Settings(
        job_folder=job.folder,
        feed_path=table_path(data_dir, "feed_lines"),
        topics_folder=job.path("topics"),
        tables_folder=job.path("tables"),
        table_key="id",
    )
    return run_all_stages(spark, settings)
