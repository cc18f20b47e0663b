"""Backtesting of keyword subscriptions against the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    posexplode_outer,
    regexp_replace,
    size,
    split,
)

from placefeed.defaults import HOME_COUNTRY
from placefeed.functions.common import all_not_null
from placefeed.functions.text import normalize_name, tokens
from placefeed.operators.posts import select_posts
from placefeed.operators.selection import in_country
from placefeed.sources.files import read_table


def count_rule_hits(
    archive: DataFrame, rules: DataFrame, country: str = HOME_COUNTRY
) -> DataFrame:
    """Count the posts, authors and posts from `country` that each rule matches, or 0 if none.

    Terms have the same semantics as in `selection.matching_terms`. All rules are matched to the
    posts' words in a single join, and only the hits are shuffled.
    """
    term = col("term")
    terms = (
        rules.select("rule_id", explode(split("terms", ",")).alias("written"))
        .withColumn("term", normalize_name("written"))
        .filter(all_not_null("term"))
        .select(
            "rule_id",
            regexp_replace(term, r"\A#", "").alias("word"),
            term.startswith("#").alias("tag_only"),
        )
    )
    post_cols = ["id", "author_id", "at_home"]
    words = (
        select_posts(
            archive, "author_id", in_country(country).alias("at_home"), "tags", "text"
        )
        .select(
            *post_cols,
            size("tags").alias("tag_count"),
            concat("tags", tokens()).alias("words"),
        )
        .select(
            *post_cols, "tag_count", posexplode_outer("words").alias("word_no", "word")
        )
    )
    is_tag = col("word_no") < col("tag_count")
    hits = (
        words.join(terms, "word")
        .filter(is_tag | ~col("tag_only"))
        .select("rule_id", *post_cols)
    )
    counts = (
        hits.distinct()
        .groupBy("rule_id")
        .agg(
            count("*").alias("posts"),
            count_distinct("author_id").alias("authors"),
            count_if("at_home").alias("country_posts"),
        )
    )
    return rules.select("rule_id").join(counts, "rule_id", "left").fillna(0)


def track_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many archived posts each keyword subscription would have matched."""
    archive = read_table(spark, data_dir, "post_archive")
    return count_rule_hits(archive, read_table(spark, data_dir, "track_rules"))
