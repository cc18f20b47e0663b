"""Unsupervised theme discovery in posts.

Posts are too short for a topic model to infer a mixture. Themes instead come from community
detection on a graph of word pairs with high co-occurrence lift within a language. The number of
themes is determined by the data, and shared hashtags connect a theme across languages.

Counts are computed over deduplicated texts, so reposts and copied texts do not affect the themes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    get,
    log,
    log2,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    struct,
)

from placefeed.functions.common import max_by_weight, all_not_null
from placefeed.functions.text import tokens
from placefeed.job import Job
from placefeed.operators.communities import find_communities
from placefeed.operators.graphs import symmetrize_edges
from placefeed.operators.posts import distinct_posts
from placefeed.operators.ranking import top_k_per_group
from placefeed.operators.skew import explode_salts, salt, salt_bitmask
from placefeed.sources.files import read_table
from placefeed.storage import materialize, store

_LINKS_AND_MENTIONS = r"(?i)https?://\S+|@\w+"
# Minimum co-occurrence count and log-likelihood ratio for an edge between two words.
_MIN_SHARED_TEXTS = 3
_MIN_EVIDENCE = 7.0
_NUM_KEYWORDS = 10


def tokenize_posts(archive: DataFrame) -> DataFrame:
    """Return each post's `day`, `lang` and sorted distinct `words`, without links or mentions."""
    words = array_distinct(tokens(regexp_replace("text", _LINKS_AND_MENTIONS, " ")))
    return distinct_posts(archive, "day", "lang", sort_array(words).alias("words"))


def learn_themes(
    posts: DataFrame, min_lift: float = 5, min_words: int = 5
) -> DataFrame:
    """Detect themes with at least `min_words` words and return one row per word.

    A word's `strength` is its weighted degree. Each `theme` is named after its strongest word,
    and `keywords` lists its top ten words by strength.
    """
    edges = materialize(symmetrize_edges(_build_association_edges(posts, min_lift)))
    strengths = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    words = materialize(find_communities(edges).join(strengths, "node"))
    top_words = sort_array(collect_list(struct("rank", "node")))["node"]
    community_keywords = (
        top_k_per_group(
            words,
            ["community"],
            max(_NUM_KEYWORDS, min_words),
            desc("strength"),
            "node",
        )
        .groupBy("community")
        .agg(top_words.alias("strongest"))
        .filter(size("strongest") >= min_words)
    )
    return words.join(community_keywords, "community").select(
        col("node").alias("word"),
        "strength",
        get("strongest", 0).alias("theme"),
        array_join(F.slice("strongest", 1, _NUM_KEYWORDS), ",").alias("keywords"),
    )


def assign_themes(posts: DataFrame, themes: DataFrame) -> DataFrame:
    """Return each post's `day` and top-scoring `theme`, which is null if no words match."""
    word_scores = themes.select(
        "word", "theme", ceil(log2(col("strength") + 1)).alias("support")
    )
    post_words = posts.select(
        "id", "day", salt("id"), explode_outer("words").alias("word")
    )
    theme_lookup = (
        post_words.groupBy("word").agg(salt_bitmask()).join(word_scores, "word")
    )
    return (
        post_words.join(explode_salts(theme_lookup), ["word", "salt"], "left")
        .groupBy("id", "day", "theme")
        .agg(F.sum("support").alias("support"))
        .groupBy("id", "day")
        .agg(max_by_weight("theme", "support").alias("theme"))
    )


def compute_theme_shares(posts: DataFrame, themes: DataFrame) -> DataFrame:
    """Compute each theme's daily post count and share. Unassigned posts get a null theme."""
    return (
        assign_themes(posts.filter(all_not_null("day")), themes)
        .groupBy("day", "theme")
        .agg(count("*").alias("posts"))
        .withColumn(
            "share", col("posts") / F.sum("posts").over(Window.partitionBy("day"))
        )
        .join(themes.select("theme", "keywords").distinct(), "theme", "left")
        .select("day", "theme", "keywords", "posts", "share")
    )


def post_themes(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Discover the archive's themes, store their words, and return each theme's daily share."""
    posts = materialize(tokenize_posts(read_table(spark, data_dir, "post_archive")))
    return compute_theme_shares(
        posts, store(learn_themes(posts), (job or Job.new(spark)).path("themes"))
    )


def _build_vocabulary(
    texts: DataFrame, text_words: DataFrame, min_lift: float
) -> DataFrame:
    """Return candidate words with their absolute (`texts`) and relative (`rate`) text frequency.

    Words in fewer than `_MIN_SHARED_TEXTS` texts or with a rate above 1/`min_lift` cannot form an
    edge and are pruned. A word is also dropped from a language if it is at least twice as frequent
    in another, since foreign words would otherwise be spuriously associated with each other.
    """
    return materialize(
        text_words.groupBy("lang", "word")
        .agg(count("*").alias("texts"), salt_bitmask())
        .filter(col("texts") >= _MIN_SHARED_TEXTS)
        .join(materialize(texts.groupBy("lang").count()), "lang")
        .withColumn("rate", col("texts") / col("count"))
        .withColumn("top_rate", F.max("rate").over(Window.partitionBy("word")))
        .filter((col("rate") * min_lift <= 1) & (col("rate") * 2 > col("top_rate")))
        .select("lang", "word", "texts", "rate", "salts")
    )


def _build_association_edges(posts: DataFrame, min_lift: float) -> DataFrame:
    """Build edges between same-language words that co-occur more often than expected by chance.

    Word counts are attached before pairs are generated, which avoids joining the pairs on word.
    """
    texts = materialize(posts.groupBy("lang", "words").agg(F.min("id").alias("id")))
    text_words = texts.select("id", "lang", salt("id"), explode("words").alias("word"))
    entry = struct("word", "texts", "rate")
    remaining_entries = F.slice("entries", col("index") + 2, size("entries"))
    pairs = (
        text_words.join(
            explode_salts(_build_vocabulary(texts, text_words, min_lift)),
            ["lang", "word", "salt"],
        )
        .groupBy("id", "lang")
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select("lang", "entries", posexplode("entries").alias("index", "one"))
        .select("lang", "one", explode(remaining_entries).alias("other"))
        .groupBy(
            "lang",
            col("one.word").alias("source"),
            col("other.word").alias("target"),
            (col("one.texts") * col("other.rate")).alias("expected"),
        )
        .agg(count("*").alias("weight"))
    )
    observed = col("weight")
    expected = col("expected")
    log_likelihood_ratio = observed * log(observed / expected) - (observed - expected)
    meets_thresholds = (observed >= _MIN_SHARED_TEXTS) & (
        observed >= min_lift * expected
    )
    return pairs.filter(meets_thresholds & (log_likelihood_ratio >= _MIN_EVIDENCE))
