"""Mention graph analysis. Accounts are identified by lowercase screen name."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode_outer,
    lower,
    nullif,
    posexplode,
)

from placefeed.functions.common import max_by_weight, all_not_null
from placefeed.operators.communities import find_communities
from placefeed.operators.graphs import (
    symmetrize_edges,
    page_rank,
    relabel,
    propagate_labels,
)
from placefeed.operators.posts import distinct_posts
from placefeed.sources.files import read_table
from placefeed.storage import materialize


class MentionGraph(NamedTuple):
    """Accounts (`node`) with their in-degree (`mentioners`), and edges weighted by post count."""

    accounts: DataFrame
    edges: DataFrame


def build_mention_graph(archive: DataFrame) -> MentionGraph:
    """Build the graph of authors and mentioned accounts, excluding self-mentions."""
    posts = archive.filter(all_not_null("author.screen_name")).select(
        "id",
        lower("author.screen_name").alias("source"),
        col("entities.user_mentions.screen_name").alias("names"),
    )
    # Rows with a null target preserve authors who have no outgoing edges.
    target = nullif(lower("name"), "source").alias("target")
    mentions = materialize(
        distinct_posts(
            posts.withColumn("name", explode_outer("names")), "source", target
        )
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    endpoints = mentions.select(
        posexplode(array("source", "target")).alias("is_target", "node")
    )
    accounts = endpoints.groupBy("node").agg(F.sum("is_target").alias("mentioners"))
    return MentionGraph(
        accounts.filter(all_not_null("node")), mentions.filter(all_not_null("target"))
    )


def rank_accounts(archive: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each account's PageRank, weighting mention edges by post count."""
    ranked = page_rank(*build_mention_graph(archive), iterations)
    return ranked.withColumnRenamed("node", "screen_name")


def infer_countries(archive: DataFrame) -> DataFrame:
    """Infer each account's `country_code` by label propagation.

    Accounts with geotagged posts are seeded with their most frequent country. Other accounts take
    the majority label of their already labelled neighbours. `round_no` is the distance to the
    nearest seed. Both columns are null for unreachable accounts.
    """
    graph = build_mention_graph(archive)
    post_countries = distinct_posts(
        archive, lower("author.screen_name").alias("node"), "country_code"
    )
    seeds = (
        post_countries.filter(all_not_null("node", "country_code"))
        .groupBy("node", "country_code")
        .count()
        .groupBy("node")
        .agg(max_by_weight("country_code", "count").alias("label"))
    )
    account_labels = graph.accounts.join(
        propagate_labels(seeds, symmetrize_edges(graph.edges)), "node", "left"
    )
    return account_labels.select("node", "label", "step").toDF(
        "screen_name", "country_code", "round_no"
    )


def detect_communities(archive: DataFrame) -> DataFrame:
    """Return each account's `community` and its size.

    A community is named after its member with the highest in-degree. Isolated accounts form
    singleton communities.
    """
    graph = build_mention_graph(archive)
    communities = find_communities(materialize(symmetrize_edges(graph.edges)))
    members = materialize(
        relabel(graph.accounts.withColumn("label", col("node")), communities, "label")
    )
    community_summary = members.groupBy("label").agg(
        max_by_weight("node", "mentioners").alias("community"),
        count("*").alias("community_size"),
    )
    return members.join(materialize(community_summary), "label").select(
        col("node").alias("screen_name"), "community", "community_size"
    )


def mention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by PageRank in the mention graph."""
    return rank_accounts(read_table(spark, data_dir, "post_archive"))


def country_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts by geotagged or inferred country and by label propagation round."""
    accounts = infer_countries(read_table(spark, data_dir, "post_archive"))
    return accounts.groupBy("country_code", "round_no").agg(
        count("*").alias("accounts")
    )


def mention_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into communities whose members mostly mention each other."""
    return detect_communities(read_table(spark, data_dir, "post_archive"))
