"""Extracts of the archive by bounding box."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placefeed.defaults import HOME_BBOX, HOME_COUNTRY
from placefeed.functions.common import all_not_null
from placefeed.functions.geo import BoundingBox, to_valid_point
from placefeed.job import Job
from placefeed.operators.posts import distinct_posts
from placefeed.operators.ranking import first_per_key
from placefeed.operators.selection import in_region
from placefeed.operators.spatial import match_boxes
from placefeed.sources.files import read_table
from placefeed.storage import store


def select_region(
    archive: DataFrame, box: BoundingBox = HOME_BBOX, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return the time, place and point of a country's posts, except those located outside `box`."""
    filtered = archive.filter(in_region(box, country))
    return distinct_posts(filtered, "event_time", "place_name", "lon", "lat")


def route_to_boxes(
    archive: DataFrame, boxes: DataFrame, path: str, name: str = "box_posts"
) -> DataFrame:
    """Write full post records partitioned by bounding box, overwriting any previous output.

    A post goes to every box that contains its point. `own_country` indicates whether it is also
    tagged with that box's country. The result is exposed to SQL as `name`, where filtering on
    `box` prunes partitions.
    """
    point = to_valid_point()
    geotagged = archive.withColumns({"lon": point["lon"], "lat": point["lat"]}).filter(
        all_not_null("lon")
    )
    bounds = boxes.select(col("country_code").alias("box_code"), *BoundingBox._fields)
    routed = match_boxes(
        first_per_key(geotagged, ["id"], "received_at"), bounds
    ).select(
        "box_code",
        col("place.country_code").eqNullSafe(col("box_code")).alias("own_country"),
        *archive.columns,
        # Partition by a copy of the column, because an empty partition value reads back as null.
        col("box_code").alias("box"),
    )
    return store(routed, path, "box", name=name).drop("box")


def region_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home country's posts, excluding neighbouring countries that its box overlaps."""
    return select_region(read_table(spark, data_dir, "post_archive"))


def box_fanout(spark: SparkSession, data_dir: str, job: Job | None = None) -> DataFrame:
    """Write geotagged posts to one partition per matching country box, and return the matches."""
    archive = read_table(spark, data_dir, "post_archive")
    boxes = read_table(spark, data_dir, "country_boxes")
    routed = route_to_boxes(archive, boxes, (job or Job.new(spark)).path("boxes"))
    return routed.select("box_code", "id", "own_country")
