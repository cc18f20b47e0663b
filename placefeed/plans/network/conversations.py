"""Reply and quote analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from placefeed.functions.common import all_not_null
from placefeed.operators.graphs import find_roots
from placefeed.operators.posts import distinct_posts
from placefeed.sources.files import read_table
from placefeed.storage import materialize


def rank_posts_by_responses(archive: DataFrame, k: int = 100) -> DataFrame:
    """Return the top `k` posts by replies and quotes, including posts missing from the archive.

    Text is fetched only for the top `k` posts by pushing an id filter down to the scan.
    """
    target_ids = array("in_reply_to_status_id", "quoted_status_id")
    responses = archive.select(
        "id", "author_id", posexplode(target_ids).alias("kind", "target")
    )
    counts = (
        responses.filter(col("target") != col("id"))
        .distinct()
        .groupBy(col("target").alias("id"))
        .agg(
            count_if(col("kind") == 0).alias("replies"),
            count_if(col("kind") == 1).alias("quotes"),
            count_distinct("author_id").alias("responders"),
        )
    )
    sort_key = (-col("replies") - col("quotes")).alias("fewness")
    top_posts = materialize(
        counts.orderBy(sort_key, "id")
        .limit(k)
        .agg(sort_array(collect_list(struct(sort_key, *counts.columns))).alias("board"))
        .select(posexplode("board").alias("index", "post"))
        .select((col("index") + 1).alias("rank"), "post.*")
    )
    top_ids = [row.id for row in top_posts.select("id").collect()]
    texts = distinct_posts(archive.filter(col("id").isin(top_ids)), "text")
    return top_posts.join(
        texts.withColumn("collected", lit(True)), "id", "left"
    ).select("rank", *counts.columns, isnotnull("collected").alias("collected"), "text")


def reconstruct_threads(archive: DataFrame) -> DataFrame:
    """Return the thread root, reply depth and thread size for each post.

    A reply is linked to its parent only if the parent is in the archive and has a smaller id,
    which also prevents cycles. Roots are resolved only for posts that have replies, then joined
    back to the replies on a salted key to avoid skew from viral posts.
    """
    parent = when(
        col("in_reply_to_status_id") < col("id"), col("in_reply_to_status_id")
    )
    salt = pmod(
        xxhash64("id"), archive.sparkSession.sparkContext.defaultParallelism * 4
    )
    posts = materialize(distinct_posts(archive, parent.alias("parent"))).withColumn(
        "salt", salt
    )
    reply_counts = materialize(
        posts.filter(all_not_null("parent")).groupBy("parent", "salt").count()
    )

    parent_ids = reply_counts.select(col("parent").alias("id"))
    parents = materialize(
        posts.join(parent_ids, "id", "left_semi").select("id", "parent")
    )
    edges = parents.join(
        parents.select(col("id").alias("parent")), "parent", "left_semi"
    )
    roots = find_roots(edges.withColumnRenamed("id", "node")).withColumnRenamed(
        "node", "id"
    )
    parent_roots = parents.join(roots, "id", "left").select(
        col("id").alias("parent"),
        coalesce("root", "id").alias("root_id"),
        (coalesce("depth", lit(0)) + 1).cast("int").alias("depth"),
    )
    reply_groups = materialize(reply_counts.join(parent_roots, "parent"))
    thread_sizes = materialize(
        reply_groups.groupBy("root_id").agg((F.sum("count") + 1).alias("thread_posts"))
    )
    return (
        posts.join(thread_sizes.toDF("id", "own_thread_posts"), "id", "left")
        .join(reply_groups.join(thread_sizes, "root_id"), ["parent", "salt"], "left")
        .select(
            "id",
            coalesce("root_id", "id").alias("root_id"),
            coalesce("depth", lit(0)).alias("depth"),
            coalesce("thread_posts", "own_thread_posts", lit(1)).alias("thread_posts"),
        )
    )


def most_answered_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 posts with the most replies and quotes."""
    return rank_posts_by_responses(read_table(spark, data_dir, "post_archive"))


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each archived post to the root of its reply thread."""
    return reconstruct_threads(read_table(spark, data_dir, "post_archive"))
