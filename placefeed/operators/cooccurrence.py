"""Hashtag co-occurrence counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from placefeed.operators.posts import distinct_posts
from placefeed.storage import materialize, materialize_with_metric

# Up to this many tags per post, generating all pairs is cheaper than pruning rare tags first.
_SHORT_LIST_THRESHOLD = 16


def count_tag_pairs(archive: DataFrame, min_posts: int) -> DataFrame:
    """Count the pairs `tag_a` < `tag_b` that co-occur in at least `min_posts` posts.

    `posts` counts the posts with both tags, `posts_a` and `posts_b` those with each tag, and
    `tagged_posts` those with any tag. Pairs are generated only within a post, once per distinct
    tag set. Long tag lists are first pruned of tags too infrequent to qualify.
    """
    tagged = distinct_posts(archive.filter(size("entities.hashtags") > 0), "tags")
    tag_sets, tagged_post_count = materialize_with_metric(
        tagged.groupBy("tags").agg(
            count("*").alias("posts"), F.min("id").alias("set_id")
        ),
        F.sum(when(size("tags") > 0, col("posts"))),
    )
    frequent_tags = materialize(
        tag_sets.select(explode("tags").alias("tag"), "posts")
        .groupBy("tag")
        .agg(F.sum("posts").alias("posts"))
        .filter(col("posts") >= min_posts)
    )

    is_short = size("tags") <= _SHORT_LIST_THRESHOLD
    pruned = (
        tag_sets.filter(~is_short)
        .select("set_id", "posts", explode("tags").alias("tag"))
        .join(frequent_tags, "tag", "left_semi")
        .groupBy("set_id", "posts")
        .agg(sort_array(collect_list("tag")).alias("tags"))
    )
    remaining_tags = F.slice("tags", col("index") + 2, size("tags"))
    pairs = (
        tag_sets.filter(is_short)
        .unionByName(pruned)
        .select("tags", "posts", posexplode("tags").alias("index", "tag_a"))
        .select("tag_a", explode(remaining_tags).alias("tag_b"), "posts")
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("posts").alias("posts"))
        .filter(col("posts") >= min_posts)
    )
    return (
        pairs.join(frequent_tags.toDF("tag_a", "posts_a"), "tag_a")
        .join(frequent_tags.toDF("tag_b", "posts_b"), "tag_b")
        .withColumn("tagged_posts", lit(tagged_post_count).cast("long"))
    )
