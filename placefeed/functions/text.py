"""Text expressions for tokens, hashtags and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    transform,
    trim,
)

HASHTAG_TEXTS = "entities.hashtags.text"

# A token is a run of letters, marks, numbers and underscores in any script.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}_]+"
_WEB_HOST_PATTERN = r"(?i)\Ahttps?://(?:www\.)?([^/?#:]*)"


def tokens(text: Column | str = "text") -> Column:
    """Split text into lowercase tokens, keeping order and duplicates. Null gives an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(TOKEN_PATTERN), 0)


def tag_set(texts: Column | str = HASHTAG_TEXTS) -> Column:
    """Lowercase, deduplicate and sort a post's hashtags. Null gives an empty array."""
    lowercase_tags = transform(array_compact(texts), lambda tag: lower(tag))
    return coalesce(sort_array(array_distinct(lowercase_tags)), array())


def hashtags_text(texts: Column | str = HASHTAG_TEXTS) -> Column:
    """Join the unmodified hashtags with commas. An empty array gives '' and null stays null."""
    return array_join(texts, ",")


def normalize_name(name: Column | str) -> Column:
    """Trim and lowercase a name for use as a lookup key, returning null if it is empty."""
    return nullif(lower(trim(name)), lit(""))


def link_host(url: Column | str) -> Column:
    """Extract the lowercase host of an HTTP(S) URL, stripping one leading `www.`.

    Return null if there is no host. Only the start of the URL is parsed, since the rest is
    often malformed.
    """
    return nullif(lower(regexp_extract(url, _WEB_HOST_PATTERN, 1)), lit(""))
