"""Day-ahead forecast of hourly post volume, for capacity planning and alerts."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
)

from placefeed.functions.common import all_not_null
from placefeed.functions.times import HOUR, period_index
from placefeed.operators.posts import distinct_posts
from placefeed.sources.files import read_table
from placefeed.storage import materialize_with_metric

_HOURS_PER_DAY = 24


def forecast_day(
    archive: DataFrame, day: date, half_life_days: float = 7, prior_strength: int = 5000
) -> DataFrame:
    """Return hourly `forecast` and `actual` post counts for a UTC day, per country with history.

    The forecast uses only earlier posts, with exponentially decaying weights. Each country's
    hourly profile is shrunk towards the global profile; the two have equal weight when the country
    has `prior_strength` historical posts. The forecast is the median of a Poisson distribution
    with the resulting mean, which minimizes the expected absolute error.
    """
    first_hour = int(datetime.combine(day, time(), UTC).timestamp()) // HOUR
    hour_offset = period_index("hour_start", HOUR) - first_hour
    posts = distinct_posts(archive, "country_code", "hour_start").withColumn(
        "hour", hour_offset
    )
    counts, min_hour = materialize_with_metric(
        posts.filter(all_not_null("country_code") & (col("hour") < _HOURS_PER_DAY))
        .groupBy("country_code", "hour")
        .agg(count("*").alias("actual")),
        F.min("hour"),
    )
    rates = _hourly_rates(
        counts.filter("hour < 0"), min_hour or 0, 0.5 ** (1 / half_life_days)
    )

    country_window = Window.partitionBy("country_code")
    hour_window = Window.partitionBy("hour")
    country_weight = col("seen") / (col("seen") + prior_strength)
    global_share = F.sum("rate").over(hour_window) / F.sum("daily_rate").over(
        hour_window
    )
    expected = (
        country_weight * col("rate")
        + (1 - country_weight) * col("daily_rate") * global_share
    )
    return (
        rates.withColumn("daily_rate", F.sum("rate").over(country_window))
        .withColumn("seen", F.sum("posts").over(country_window))
        .withColumn("forecast", floor(expected + 1 / 3).cast("double"))
        .join(counts, ["country_code", "hour"], "left")
        .select(
            "country_code",
            timestamp_seconds((col("hour") + first_hour) * HOUR).alias("hour_start"),
            coalesce("actual", lit(0)).alias("actual"),
            "forecast",
        )
    )


def volume_forecast(
    spark: SparkSession, data_dir: str, day: date = date(2024, 3, 17)
) -> DataFrame:
    """Forecast hourly post volume per country for `day` from the preceding days."""
    return forecast_day(read_table(spark, data_dir, "post_archive"), day)


def _hourly_rates(history: DataFrame, min_hour: int, daily_decay: float) -> DataFrame:
    """Compute the weighted mean count per country and hour of day. Missing hours count as zero.

    Hours are offsets from the start of the forecast day, so they are negative in `history`.
    """
    age_days = floor((-col("hour") - 1) / _HOURS_PER_DAY)
    # Clamp the weight so that it does not underflow to zero for decades-old history.
    weight = greatest(F.pow(daily_decay, age_days), lit(1e-100))
    observed = history.select(
        "country_code", pmod("hour", _HOURS_PER_DAY), "actual", weight
    )
    hour_spine = (
        history.select("country_code")
        .distinct()
        .select(
            "country_code",
            explode(sequence(lit(0), lit(_HOURS_PER_DAY - 1))),
            lit(0),
            lit(0),
        )
    )
    days_observed = floor((col("hour") - min_hour) / _HOURS_PER_DAY)
    total_weight = (1 - F.pow(daily_decay, greatest(days_observed, lit(1)))) / (
        1 - daily_decay
    )
    return (
        observed.union(hour_spine)
        .toDF("country_code", "hour", "posts", "weight")
        .groupBy("country_code", "hour")
        .agg(
            F.sum("posts").alias("posts"),
            (F.sum(col("posts") * col("weight")) / total_weight).alias("rate"),
        )
    )
