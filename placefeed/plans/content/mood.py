"""Sentiment analysis of posts using a weighted lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    explode,
    lower,
    size,
    when,
)

from placefeed.defaults import HOME_COUNTRY
from placefeed.functions.common import all_not_null
from placefeed.functions.text import tokens
from placefeed.operators.posts import select_posts
from placefeed.operators.selection import in_country
from placefeed.operators.sentiment import score_posts
from placefeed.sources.files import read_table
from placefeed.storage import materialize_with_metric


def average_daily_sentiment(archive: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count positive and negative posts and average all scores per country and UTC day."""
    posts = select_posts(archive, "country_code", "day", "text").filter(
        all_not_null("day")
    )
    return (
        score_posts(posts, lexicon)
        .groupBy("country_code", "day")
        .agg(
            count("*").alias("posts"),
            count_if(col("score") > 0).alias("positive"),
            count_if(col("score") < 0).alias("negative"),
            avg("score").alias("mean_score"),
        )
    )


def compare_tag_sentiment(
    archive: DataFrame,
    lexicon: DataFrame,
    country: str = HOME_COUNTRY,
    min_posts: int = 5,
) -> DataFrame:
    """Compare mean scores inside and outside `country` for tags with at least `min_posts` posts."""
    tagged = archive.filter(size("entities.hashtags") > 0)
    posts = select_posts(
        tagged, in_country(country).eqNullSafe(True).alias("home"), "tags", "text"
    )
    is_home, score = col("home"), col("score")
    return (
        score_posts(posts, lexicon)
        .select(explode("tags").alias("tag"), is_home, score)
        .groupBy("tag")
        .agg(
            count_if(is_home).alias("home_posts"),
            count_if(~is_home).alias("other_posts"),
            avg(when(is_home, score)).alias("home_score"),
            avg(when(~is_home, score)).alias("other_score"),
        )
        .filter(col("home_posts") + col("other_posts") >= min_posts)
    )


def suggest_terms(
    archive: DataFrame,
    labels: DataFrame,
    lexicon: DataFrame,
    min_posts: int = 5,
    min_ratio: float = 2.0,
) -> DataFrame:
    """Return tokens missing from the lexicon that are associated with positive or negative posts.

    `lean` is the positive-to-negative ratio of document frequencies, with add-one smoothing.
    A token qualifies if it is at least `min_ratio` times as frequent in one class as in the other.
    """
    binary_labels = labels.filter(col("sentiment").isin("positive", "negative")).select(
        col("post_id").alias("id"), (col("sentiment") == "positive").alias("liked")
    )
    # Real tokens are never empty, so an empty sentinel token gives class totals in the same pass.
    tokens_with_sentinel = array_append(array_distinct(tokens()), "")
    counts, totals = materialize_with_metric(
        select_posts(archive, "text")
        .join(binary_labels, "id")
        .dropDuplicates(["id"])
        .select(explode(tokens_with_sentinel).alias("token"), "liked")
        .groupBy("token")
        .agg(
            count_if("liked").alias("positive_posts"),
            count_if(~col("liked")).alias("negative_posts"),
        )
        .filter(col("positive_posts") + col("negative_posts") >= min_posts),
        array(F.max("positive_posts"), F.max("negative_posts")),
    )
    total_positive, total_negative = (float(total or 0) for total in totals)
    numerator = (col("positive_posts") + 1) * (total_negative + 2)
    denominator = (col("negative_posts") + 1) * (total_positive + 2)
    candidates = counts.withColumn("lean", numerator / denominator).filter(
        (col("token") != "")
        & ((col("lean") >= min_ratio) | (col("lean") <= 1 / min_ratio))
    )
    return candidates.join(
        lexicon.select(lower("term").alias("token")), "token", "left_anti"
    )


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average sentiment per country and day."""
    archive = read_table(spark, data_dir, "post_archive")
    return average_daily_sentiment(
        archive, read_table(spark, data_dir, "sentiment_lexicon")
    )


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average sentiment per hashtag, inside and outside the home country."""
    archive = read_table(spark, data_dir, "post_archive")
    return compare_tag_sentiment(
        archive, read_table(spark, data_dir, "sentiment_lexicon")
    )


def lexicon_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new sentiment lexicon terms based on their polarity in labelled posts."""
    return suggest_terms(
        read_table(spark, data_dir, "post_archive"),
        read_table(spark, data_dir, "sentiment_labels"),
        read_table(spark, data_dir, "sentiment_lexicon"),
    )
