"""K-means clustering of post locations."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    element_at,
    lit,
    struct,
)

from placefeed.defaults import HOME_BBOX
from placefeed.functions.geo import BoundingBox
from placefeed.operators.posts import distinct_posts
from placefeed.operators.selection import in_box
from placefeed.sources.files import read_table
from placefeed.storage import materialize_with_metric

Point = tuple[float, float]


def find_centres(
    archive: DataFrame,
    bbox: BoundingBox = HOME_BBOX,
    k: int = 12,
    tolerance: float = 0.01,
    seed: int = 42,
) -> DataFrame:
    """Return `k` k-means centres for the points in `bbox`, or one per point if there are fewer.

    Distances are in degrees. Centres are numbered from west to east, and each row includes the
    cluster's post count and sum of squared errors.
    """
    posts = distinct_posts(archive.filter(in_box(bbox)), "lon", "lat")
    by_point = posts.groupBy(col("lon").cast("double"), col("lat").cast("double"))
    points, num_points = materialize_with_metric(
        by_point.agg(count("*").alias("posts")), count("*")
    )
    if num_points <= k:
        centres = sorted((row.lon, row.lat) for row in points.take(k))
    else:
        kmeans = KMeans(k=k, weightCol="posts", tol=tolerance, maxIter=100, seed=seed)
        model = kmeans.fit(
            points.withColumn("features", array_to_vector(array("lon", "lat")))
        )
        initial_centres = sorted(
            {(float(lon), float(lat)) for lon, lat in model.clusterCenters()}
        )
        centres = refine_centres(points, initial_centres, k, tolerance)
    return _summarize_clusters(points, centres).select(
        "centre_no", "lon", "lat", "posts", "squared_error"
    )


def refine_centres(
    points: DataFrame, centres: list[Point], k: int, tolerance: float
) -> list[Point]:
    """Iterate until `k` clusters are non-empty, with centres within `tolerance` of their means.

    MLlib guarantees neither. Missing centres are reseeded at the points with the largest error.
    """
    while True:
        clusters = _summarize_clusters(points, centres).collect()
        max_shift = max(math.dist(row.mean, (row.lon, row.lat)) for row in clusters)
        if len(clusters) == k and max_shift <= tolerance:
            return centres
        farthest = sorted((row.farthest for row in clusters), reverse=True)[
            : k - len(clusters)
        ]
        centres = sorted(
            {tuple(row.mean) for row in clusters} | {(p.lon, p.lat) for p in farthest}
        )


def activity_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return twelve cluster centres for post locations in the collection bounding box."""
    return find_centres(read_table(spark, data_dir, "post_archive"))


def _summarize_clusters(points: DataFrame, centres: Sequence[Point]) -> DataFrame:
    """Assign points to the nearest centre (the first on ties) and summarize non-empty clusters."""
    centres_array = lit([list(centre) for centre in centres]).cast(
        "array<array<double>>"
    )
    lon = col("lon")
    lat = col("lat")
    posts = col("posts")
    squared_errors = array(
        *((lon - x) * (lon - x) + (lat - y) * (lat - y) for x, y in centres)
    )
    centre = element_at(centres_array, col("centre_no"))
    return (
        points.withColumn("errors", squared_errors.cast("array<double>"))
        .withColumn("error", array_min("errors"))
        .withColumn("centre_no", array_position("errors", col("error")).cast("int"))
        .groupBy("centre_no")
        .agg(
            F.sum(posts).alias("posts"),
            F.sum(posts * col("error")).alias("squared_error"),
            array(*(F.sum(posts * axis) / F.sum(posts) for axis in (lon, lat))).alias(
                "mean"
            ),
            F.max(struct("error", "lon", "lat")).alias("farthest"),
        )
        .withColumns({"lon": centre[0], "lat": centre[1]})
    )
