"""Activity per town, geocoded from post coordinates or author profile locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    desc_nulls_last,
    explode,
    isnull,
    substring_index,
)

from placefeed.defaults import MIN_AUTHORS
from placefeed.functions.common import all_not_null
from placefeed.functions.geo import to_valid_point
from placefeed.functions.text import normalize_name
from placefeed.operators.posts import count_posts_and_authors, distinct_posts
from placefeed.operators.ranking import first_per_key
from placefeed.operators.spatial import nearest_towns
from placefeed.sources.files import read_table
from placefeed.storage import materialize


def count_by_nearest_town(
    archive: DataFrame,
    gazetteer: DataFrame,
    radius_km: float = 25,
    min_authors: int = MIN_AUTHORS,
) -> DataFrame:
    """Count posts and authors by nearest town. Points with none in range get a null town."""
    points = distinct_posts(archive, "author_id", "lon", "lat").filter(
        all_not_null("lon")
    )
    counts = count_posts_and_authors(
        nearest_towns(points, gazetteer, radius_km), "town_id"
    )
    return _with_town_names(counts.filter(col("authors") >= min_authors), gazetteer)


def count_by_profile_town(archive: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Count posts without a geotag by town, matching the profile location up to its first comma.

    Ambiguous names resolve to the most populous town. Unmatched posts get a null town.
    """
    aliases = array_append(coalesce("other_names", array()), col("town"))
    town_aliases = gazetteer.withColumn("spelling", explode(aliases))
    names = town_aliases.withColumn("name", normalize_name("spelling"))
    town_lookup = first_per_key(
        names, ["name"], desc_nulls_last("population"), "town_id"
    )

    untagged = archive.filter(isnull("place") & to_valid_point().isNull())
    profile_town = normalize_name(substring_index("author.location", ",", 1))
    posts = distinct_posts(untagged, "author_id", profile_town.alias("name"))
    geocoded = posts.join(
        materialize(town_lookup.select("name", "town_id")), "name", "left"
    )
    return _with_town_names(count_posts_and_authors(geocoded, "town_id"), gazetteer)


def posts_by_nearest_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts and authors by the nearest town within 25 km."""
    archive = read_table(spark, data_dir, "post_archive")
    return count_by_nearest_town(archive, read_table(spark, data_dir, "gazetteer"))


def profile_geocoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts without a geotag by town, geocoded from the author's profile location."""
    archive = read_table(spark, data_dir, "post_archive")
    return count_by_profile_town(archive, read_table(spark, data_dir, "gazetteer"))


def _with_town_names(counts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    enriched = counts.join(gazetteer, "town_id", "left")
    return enriched.select("town_id", "town", "country_code", "posts", "authors")
