"""Serving table aggregates for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping_id,
    lit,
)

from placefeed.functions.times import utc_day
from placefeed.job import Job
from placefeed.sources.files import read_table
from placefeed.storage import store

# Aggregation levels, indexed by grouping id.
GRAINS = ["day_country", "day", "country", "all"]


def roll_up(serving: DataFrame) -> DataFrame:
    """Cube counts by day and country. `grain` distinguishes subtotals from null keys.

    Rows are pre-aggregated per account, so the cube expands only those counts to its four levels.
    """
    per_account = serving.groupBy(
        utc_day("event_time").alias("day"), "country_code", "screen_name"
    ).agg(
        count("*").alias("posts"),
        count_if(col("coordinates") != "").alias("with_point"),
        count_if(col("hashtags") != "").alias("with_tags"),
    )
    cube = per_account.cube("day", "country_code").agg(
        get(lit(GRAINS), grouping_id().cast("int")).alias("grain"),
        F.sum("posts").alias("posts"),
        count_distinct("screen_name").alias("authors"),
        F.sum("with_point").alias("with_point"),
        F.sum("with_tags").alias("with_tags"),
    )
    return cube.select(
        "grain", "day", "country_code", "posts", "authors", "with_point", "with_tags"
    )


def dashboard_rollup(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Overwrite and return the dashboard's summary of the serving table by day and country."""
    summary = roll_up(read_table(spark, data_dir, "serving_by_id"))
    return store(
        summary, (job or Job.new(spark)).path("summary"), name="dashboard_rollup"
    )
