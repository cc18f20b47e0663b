"""Language shares and frequent terms. A missing language is reported as `und`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, explode, lit

from placefeed.functions.common import all_not_null, sum_on_previous_day
from placefeed.functions.text import tokens
from placefeed.operators.posts import distinct_posts, weighted_posts
from placefeed.operators.ranking import top_k_per_group
from placefeed.sources.files import read_table


def compute_language_shares(archive: DataFrame) -> DataFrame:
    """Compute each language's share of posts per country and day, and its previous-day share.

    `previous_share` is 0 if the language was unused that day, and null if the country had no posts.
    """
    group_cols = ["country_code", "day", "lang"]
    posts = distinct_posts(archive, *group_cols).filter(all_not_null("day"))
    daily_total = F.sum("posts").over(Window.partitionBy("country_code", "day"))
    previous_posts = coalesce(
        sum_on_previous_day("posts", "country_code", "lang"), lit(0)
    )
    return (
        posts.groupBy(*group_cols)
        .agg(count("*").alias("posts"))
        .withColumn("all_day_before", sum_on_previous_day("posts", "country_code"))
        .select(
            *group_cols,
            "posts",
            (col("posts") / daily_total).alias("share"),
            (previous_posts / col("all_day_before")).alias("previous_share"),
        )
    )


def find_frequent_terms(archive: DataFrame, k: int = 200) -> DataFrame:
    """Return the heavy hitters: tokens with a relative frequency of at least 1/`k` in a language.

    Counts are exact, since map-side aggregation costs no more than updating a sketch. At most `k`
    tokens per language can qualify, so only the top `k` are joined to the totals.
    """
    counts = (
        weighted_posts(archive, "lang", "text")
        .select("lang", "weight", explode(tokens()).alias("token"))
        .groupBy("lang", "token")
        .agg(F.sum("weight").alias("occurrences"))
    )
    totals = counts.groupBy("lang").agg(F.sum("occurrences").alias("lang_tokens"))
    top_tokens = top_k_per_group(
        counts, ["lang"], k, desc("occurrences"), "token"
    ).drop("rank")
    return top_tokens.join(totals, "lang").filter(
        col("occurrences") * k >= col("lang_tokens")
    )


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's daily and previous-day share of a country's posts."""
    return compute_language_shares(read_table(spark, data_dir, "post_archive"))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent terms per language, for word clouds and keyword selection."""
    return find_frequent_terms(read_table(spark, data_dir, "post_archive"))
