"""Geotag coverage and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, get, isnull, when

from placefeed.defaults import HOME_BBOX
from placefeed.functions.common import all_not_null
from placefeed.functions.geo import BoundingBox, is_valid_lon_lat, to_valid_point
from placefeed.operators.posts import (
    count_posts_and_authors,
    distinct_posts,
    with_share,
)
from placefeed.operators.selection import in_box
from placefeed.operators.spatial import locate_in_outlines
from placefeed.sources.files import read_table


def count_geotags(archive: DataFrame) -> DataFrame:
    """Count posts per day with a valid point, a place, both or neither.

    Posts with invalid timestamps are grouped under a null day.
    """
    posts = distinct_posts(
        archive,
        "day",
        to_valid_point().isNotNull().alias("has_point"),
        all_not_null("place").alias("has_place"),
    )
    has_point = col("has_point")
    has_place = col("has_place")
    total = count("*")
    return posts.groupBy("day").agg(
        total.alias("posts"),
        count_if(has_point & has_place).alias("point_and_place"),
        count_if(has_point & ~has_place).alias("point_only"),
        count_if(~has_point & has_place).alias("place_only"),
        count_if(~has_point & ~has_place).alias("neither"),
        (count_if(has_point) / total).alias("point_share"),
        (count_if(has_point | has_place) / total).alias("tagged_share"),
    )


def count_box_posts_by_country(
    archive: DataFrame, bbox: BoundingBox = HOME_BBOX
) -> DataFrame:
    """Count posts with a point inside `bbox` by tagged country, which may be null."""
    posts = distinct_posts(archive.filter(in_box(bbox)), "country_code", "author_id")
    return with_share(count_posts_and_authors(posts, "country_code"))


def compare_with_borders(archive: DataFrame, countries: DataFrame) -> DataFrame:
    """Count posts by located country (point-in-polygon) and tagged country."""
    posts = distinct_posts(archive, "country_code", "lon", "lat").filter(
        all_not_null("lon")
    )
    return (
        locate_in_outlines(
            posts.withColumnRenamed("country_code", "tagged_code"), countries
        )
        .groupBy("located_code", "tagged_code")
        .agg(count("*").alias("posts"))
    )


def audit_coordinates(archive: DataFrame, countries: DataFrame) -> DataFrame:
    """Count posts with coordinates and their authors by source app and `verdict`.

    The first matching rule sets the verdict: `zero` for (0, 0), `plausible` inside the tagged
    country's bounding box, `swapped` if inside it with longitude and latitude swapped, `invalid`,
    `unchecked` if the country is unknown, and `elsewhere` otherwise.
    """
    raw_lon = get("coordinates.coordinates", 0)
    raw_lat = get("coordinates.coordinates", 1)
    bbox = BoundingBox(*map(col, BoundingBox._fields))
    verdict = (
        when((raw_lon == 0) & (raw_lat == 0), "zero")
        .when(all_not_null("point") & bbox.contains(raw_lon, raw_lat), "plausible")
        .when(
            is_valid_lon_lat(raw_lat, raw_lon) & bbox.contains(raw_lat, raw_lon),
            "swapped",
        )
        .when(isnull("point"), "invalid")
        .when(isnull("west"), "unchecked")
        .otherwise("elsewhere")
    )
    with_coords = archive.filter(all_not_null("coordinates")).withColumn(
        "point", to_valid_point()
    )
    with_bbox = with_coords.join(
        countries, col("place.country_code") == col("country_code"), "left"
    )
    posts = distinct_posts(with_bbox, "author_id", "source", verdict.alias("verdict"))
    return count_posts_and_authors(posts, "source", "verdict")


def geotag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per day with a point, a place, both or neither."""
    return count_geotags(read_table(spark, data_dir, "post_archive"))


def box_spillover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts inside the collection bounding box by tagged country."""
    return count_box_posts_by_country(read_table(spark, data_dir, "post_archive"))


def border_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the country containing each post's point with its tagged country."""
    archive = read_table(spark, data_dir, "post_archive")
    return compare_with_borders(archive, read_table(spark, data_dir, "country_boxes"))


def point_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which apps send zero, swapped, invalid or out-of-country coordinates."""
    archive = read_table(spark, data_dir, "post_archive")
    return audit_coordinates(archive, read_table(spark, data_dir, "country_boxes"))
