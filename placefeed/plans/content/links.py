"""Rankings of the hosts that posts link to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, explode

from placefeed.functions.common import all_not_null
from placefeed.functions.text import link_host
from placefeed.operators.posts import count_posts_and_authors, distinct_posts
from placefeed.operators.ranking import top_k_per_group
from placefeed.sources.files import read_table


def rank_link_hosts(archive: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` hosts per day by distinct authors, so one bot cannot inflate a rank."""
    links = archive.withColumn("url", explode("entities.urls.expanded_url"))
    hosts = distinct_posts(links, "day", "author_id", link_host("url").alias("host"))
    counts = count_posts_and_authors(
        hosts.filter(all_not_null("day", "host")), "day", "host"
    )
    ranked = top_k_per_group(counts, ["day"], k, desc("authors"), desc("posts"), "host")
    return ranked.select("day", "rank", "host", "authors", "posts")


def top_link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten linked hosts per day by distinct authors."""
    return rank_link_hosts(read_table(spark, data_dir, "post_archive"))
