"""Lexicon-based sentiment scoring."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    count_if,
    lit,
    lower,
    max_by,
    posexplode_outer,
    when,
)

from placefeed.functions.common import all_not_null
from placefeed.functions.text import tokens

_MAX_INLINE_TERMS = 200_000


def token_weights(lexicon: DataFrame) -> DataFrame:
    """Return the latest non-null `weight` for each lowercased `token` in the lexicon."""
    entries = lexicon.filter(all_not_null("term", "weight"))
    return entries.groupBy(lower("term").alias("token")).agg(
        max_by("weight", "entry_id").alias("weight")
    )


def score_posts(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return one row per post, replacing `text` with `score`, the sum of its token weights.

    The input may contain exact duplicates. Each duplicate is scored and the total is divided by
    the number of copies, which avoids shuffling the full text to deduplicate.
    """
    group_cols = [name for name in posts.columns if name != "text"]
    words = posts.select(
        *group_cols, posexplode_outer(tokens()).alias("word_no", "token")
    )
    is_first_token = coalesce("word_no", lit(0)) == 0
    weighted_words = words.join(token_weights(lexicon), "token", "left")
    total = coalesce(F.sum("weight"), lit(0))
    return (
        weighted_words.filter(is_first_token | all_not_null("weight"))
        .groupBy(*group_cols)
        .agg((total / count_if(is_first_token)).cast("long").alias("score"))
    )


def text_score(lexicon: DataFrame) -> Column:
    """Build a per-row score for `text`, for streaming queries that cannot re-aggregate tokens.

    The lexicon is inlined in the query plan, so more than 200,000 terms raises `ValueError`.
    """
    entries = token_weights(lexicon).limit(_MAX_INLINE_TERMS + 1).collect()
    if len(entries) > _MAX_INLINE_TERMS:
        raise ValueError(
            f"a stream takes a lexicon of at most {_MAX_INLINE_TERMS} terms"
        )
    terms_by_weight = defaultdict(list)
    for token, weight in entries:
        terms_by_weight[weight].append(token)

    def get_weight(token: Column) -> Column:
        cases = (
            when(token.isin(terms), weight) for weight, terms in terms_by_weight.items()
        )
        return coalesce(*cases, lit(0))

    return aggregate(
        tokens(), lit(0).cast("long"), lambda acc, token: acc + get_weight(token)
    )
