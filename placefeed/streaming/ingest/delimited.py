"""Build the country feed from posts that arrive as delimited text instead of JSON.

`placefeed load-delimited` reads the separator and field positions from its settings.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placefeed import defaults
from placefeed.functions.times import post_time
from placefeed.job import Job
from placefeed.operators.parsing import parse_delimited
from placefeed.schema import SERVING_BY_TIME
from placefeed.sources.files import stream_table
from placefeed.streaming.runner import run_to_files


def parse_delimited_posts(
    lines: DataFrame,
    country: str = defaults.HOME_COUNTRY,
    separator: str = ",",
    field_positions: Mapping[str, int] = defaults.DELIMITED_POSITIONS,
    quote: str | None = None,
) -> DataFrame:
    """Parse one country's lines into the serving schema.

    Missing fields and invalid timestamps become null.
    """
    parsed = parse_delimited(lines, "line", field_positions, separator, quote)
    posts = parsed.filter(col("country_code") == country).withColumn(
        "event_time", post_time()
    )
    return posts.select("line_id", *SERVING_BY_TIME.columns)


def delimited_country_feed(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Parse comma-separated lines by field position and return the home country's posts."""
    posts = parse_delimited_posts(stream_table(spark, data_dir, "delimited_lines"))
    return run_to_files(posts, job or Job.new(spark), "posts")


def quoted_country_feed(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Parse the delimited feed as CSV, recovering posts whose quoted text contains commas."""
    posts = parse_delimited_posts(
        stream_table(spark, data_dir, "delimited_lines"), quote='"'
    )
    return run_to_files(posts, job or Job.new(spark), "posts")
