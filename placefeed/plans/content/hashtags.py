"""Hashtag rankings, trends and co-occurrence. Tags are case-insensitive and count once per post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    stack,
    struct,
)

from placefeed.functions.common import max_by_weight, all_not_null, sum_on_previous_day
from placefeed.operators.cooccurrence import count_tag_pairs
from placefeed.operators.graphs import relabel, find_roots
from placefeed.operators.posts import explode_tags
from placefeed.operators.ranking import top_k_per_group
from placefeed.sources.files import read_table
from placefeed.storage import materialize


def rank_daily_tags(archive: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` tags by post count per country and UTC day, breaking ties by tag."""
    group_cols = ["country_code", "day"]
    ranked = top_k_per_group(
        _tag_counts(archive, *group_cols), group_cols, k, desc("posts"), "tag"
    )
    return ranked.select(*group_cols, "rank", "tag", "posts")


def rank_growing_tags(archive: DataFrame, k: int = 10, min_posts: int = 3) -> DataFrame:
    """Return the top `k` tags per day by day-over-day growth.

    Both counts use add-one smoothing so that growth is finite for new tags.
    """
    posts = col("posts")
    previous_posts = col("previous_posts")
    growing = (
        _tag_counts(archive, "day")
        .withColumn(
            "previous_posts", coalesce(sum_on_previous_day("posts", "tag"), lit(0))
        )
        .filter((posts >= min_posts) & (posts > previous_posts))
        .withColumn("growth", (posts + 1) / (previous_posts + 1))
    )
    ranked = top_k_per_group(growing, ["day"], k, desc("growth"), desc("posts"), "tag")
    return ranked.select("day", "rank", "tag", "posts", "previous_posts", "growth")


def measure_lift(archive: DataFrame, min_posts: int = 3) -> DataFrame:
    """Compute lift (observed / expected count) for tag pairs in at least `min_posts` posts."""
    marginal_product = col("posts_a").cast("double") * col("posts_b")
    lift = col("posts").cast("double") * col("tagged_posts") / marginal_product
    return count_tag_pairs(archive, min_posts).select(
        "tag_a", "tag_b", "posts", "posts_a", "posts_b", lift.alias("lift")
    )


def cluster_tags(archive: DataFrame, min_posts: int = 2) -> DataFrame:
    """Cluster tags by linking each to its nearest neighbour by Jaccard similarity over posts.

    Each cluster is labelled with its most frequent tag.
    """
    jaccard = col("posts") / (col("posts_a") + col("posts_b") - col("posts"))
    directed_pairs = stack(
        lit(2), "tag_a", "posts_a", "tag_b", "tag_b", "posts_b", "tag_a"
    )
    tags = materialize(
        count_tag_pairs(archive, min_posts)
        .select("tag_a", "tag_b", "posts_a", "posts_b", jaccard.alias("closeness"))
        .select(directed_pairs.alias("tag", "posts", "partner"), "closeness")
        .groupBy("tag", "posts")
        .agg(max_by_weight("partner", "closeness").alias("partner"))
    )
    # Similarity is symmetric, so every path ends in a pair of mutual nearest neighbours.
    # Keeping only one of that pair's two edges breaks the cycle and leaves a forest.
    edge_key = least("tag", "partner"), greatest("tag", "partner")
    edge = struct(col("tag").alias("node"), col("partner").alias("parent"))
    forest = tags.groupBy(*edge_key).agg(F.max(edge).alias("link")).select("link.*")
    roots = find_roots(forest).select("node", "root")

    members = relabel(tags.withColumn("root", col("tag")), roots, "root")
    clusters = members.groupBy("root").agg(
        max_by_weight("tag", "posts").alias("lead_tag"), count("*").alias("group_size")
    )
    labelled = members.join(materialize(clusters), "root")
    return labelled.select("tag", "posts", "lead_tag", "group_size")


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most used hashtags per country and day."""
    return rank_daily_tags(read_table(spark, data_dir, "post_archive"))


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest-growing hashtags per day."""
    return rank_growing_tags(read_table(spark, data_dir, "post_archive"))


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring hashtag pairs and their lift."""
    return measure_lift(read_table(spark, data_dir, "post_archive"))


def hashtag_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hashtags into topics by co-occurrence."""
    return cluster_tags(read_table(spark, data_dir, "post_archive"))


def _tag_counts(archive: DataFrame, *group_cols: str) -> DataFrame:
    post_tags = explode_tags(archive, *group_cols).filter(all_not_null("day"))
    return post_tags.groupBy(*group_cols, "tag").agg(count("*").alias("posts"))
