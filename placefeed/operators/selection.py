"""Predicates that filter posts by country, area, keyword or sample.

Each is a Column expression over typed posts, for use with `where` in batch or streaming queries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import arrays_overlap, col, concat, conv, lit, md5, substring

from placefeed.functions.geo import BoundingBox, to_valid_point
from placefeed.functions.text import tag_set, tokens

# Payload fields required by the bounding box, keyword and sampling predicates.
BOX_PATHS = ("coordinates.coordinates",)
TERM_PATHS = ("text", "entities.hashtags")
SAMPLE_PATHS = ("id",)


def in_country(code: str) -> Column:
    """Match posts whose tagged place has exactly this country code."""
    return col("place.country_code") == code


def with_profile_location(location: str) -> Column:
    """Match posts whose author's free-text profile location equals `location`."""
    return col("author.location") == location


def in_box(box: BoundingBox) -> Column:
    """Match posts with a valid point inside the box. Evaluates to null without a valid point."""
    point = to_valid_point()
    return box.contains(point["lon"], point["lat"])


def not_outside(box: BoundingBox) -> Column:
    """Match posts inside the box or without a valid point, such as those with only a place tag."""
    return to_valid_point().isNull() | in_box(box)


def in_region(box: BoundingBox, code: str) -> Column:
    """Match posts tagged with the country, unless their point is outside its bounding box."""
    return in_country(code) & not_outside(box)


def matching_terms(terms: str) -> Column:
    """Match posts that contain any of the comma-separated terms, ignoring case.

    A word matches a whole token of the text or a hashtag; `#word` matches only the hashtag.
    """
    search_terms = sorted({term.strip(" ").lower() for term in terms.split(",")} - {""})
    words = [term for term in search_terms if not term.startswith("#")]
    tags = [term.removeprefix("#") for term in search_terms]
    return _has_any(tag_set(), tags) | _has_any(tokens(), words)


def in_sample(fraction: float, seed: int) -> Column:
    """Match posts in a deterministic, hash-based sample.

    Membership depends only on the id and seed, so it is stable across duplicates and replays,
    and a smaller fraction selects a subset of a larger one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must be from 0 to 1, not {fraction}")
    digest = md5(concat(col("id").cast("string"), lit(f":{seed}")))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") < fraction * 2**32


def _has_any(values: Column, targets: list[str]) -> Column:
    return arrays_overlap(values, lit(targets)) if targets else lit(False)
