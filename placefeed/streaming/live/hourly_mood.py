"""Aggregate a country's hourly sentiment directly from the raw topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_seconds, try_divide, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from placefeed import defaults
from placefeed.functions.common import all_not_null
from placefeed.job import Job
from placefeed.operators.parsing import parse_country_payloads
from placefeed.operators.posts import select_posts
from placefeed.operators.records import sent_order
from placefeed.operators.sentiment import text_score
from placefeed.schema import DOUBLE, LONG, TIMESTAMP, TableLayout, by_day, struct_type
from placefeed.sinks.folder_table import FolderTable
from placefeed.sources.files import read_table
from placefeed.sources.topics import stored_topic
from placefeed.streaming.runner import for_each_batch
from placefeed.streaming.state import emit_summary_changes

HOURLY_SENTIMENT_LAYOUT = TableLayout(
    struct_type(
        hour_start=TIMESTAMP,
        posts=LONG,
        positive=LONG,
        negative=LONG,
        mean_score=DOUBLE,
    ),
    key=("hour_start",),
    partition=by_day("hour_start"),
)


def track_hourly_sentiment(
    records: DataFrame,
    lexicon: DataFrame,
    sentiment_table: FolderTable,
    job: Job,
    country: str = defaults.HOME_COUNTRY,
) -> StreamingQuery:
    """Upsert post counts and the mean score for each UTC hour into `sentiment_table`.

    Posts are deduplicated by id, keeping the record that was sent first. If that record arrives
    after a duplicate, the duplicate's score is retracted from its hour.
    """
    parsed = parse_country_payloads(records, country, ["id", "created_at", "text"])
    posts = select_posts(parsed, "hour_start", sent_order().alias("position"), "text")
    scored_posts = posts.filter(all_not_null("id", "hour_start")).select(
        "id",
        "position.*",
        unix_seconds("hour_start").alias("hour"),
        text_score(lexicon).alias("score"),
    )
    sign, score = col("sign"), col("score")
    totals = (
        emit_summary_changes(
            scored_posts, "id", lambda rows: [min(rows)], keys_recur=False
        )
        .groupBy(timestamp_seconds("hour").alias("hour_start"))
        .agg(
            F.sum(sign).alias("posts"),
            F.sum(sign * (score > 0).cast("long")).alias("positive"),
            F.sum(sign * (score < 0).cast("long")).alias("negative"),
            try_divide(F.sum(sign * score), F.sum(sign)).alias("mean_score"),
        )
    )
    is_empty = col("posts") == 0
    return for_each_batch(
        totals,
        lambda batch_df, _: sentiment_table.upsert(batch_df, is_empty),
        job,
        "update",
    )


def sentiment_stream(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Return the home country's hourly total, positive and negative post counts and mean score."""
    job = job or Job.new(spark)
    sentiment_table = FolderTable(spark, job.path("hours"), HOURLY_SENTIMENT_LAYOUT)
    lexicon = read_table(spark, data_dir, "sentiment_lexicon")
    track_hourly_sentiment(
        stored_topic(data_dir).stream(spark), lexicon, sentiment_table, job
    ).awaitTermination()
    return sentiment_table.read()
