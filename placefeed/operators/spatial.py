"""Spatial joins of points to bounding boxes, country polygons and towns.

Each is an equi-join on grid cells followed by an exact geometry test, so a point is compared only
with nearby shapes. Points are rows with `lon` and `lat` columns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_union,
    col,
    collect_list,
    cos,
    exists,
    explode,
    forall,
    greatest,
    inline,
    least,
    lit,
    radians,
    sequence,
    sin,
    size,
    struct,
    transform,
    when,
)

from placefeed.functions.geo import (
    EARTH_RADIUS_KM,
    BoundingBox,
    great_circle_km,
    grid_index,
    is_valid_lon_lat,
)
from placefeed.storage import materialize

_BOX_CELL_DEGREES = 5.0
_BAND_DEGREES = 0.25
_EAST, _NORTH = 180.0, 90.0


def match_boxes(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join each point to every bounding box that contains it, keeping the columns of both."""
    west, south, east, north = (col(name).cast("float") for name in BoundingBox._fields)

    def get_lon_cells(low: Column, high: Column) -> Column:
        return _cells_between(low, high, _EAST, _BOX_CELL_DEGREES)

    wrapped_cells = array_union(
        get_lon_cells(west, lit(_EAST)), get_lon_cells(lit(-_EAST), east)
    )
    box_cells = boxes.withColumn(
        "_x",
        explode(when(west > east, wrapped_cells).otherwise(get_lon_cells(west, east))),
    ).withColumn("_y", explode(_cells_between(south, north, _NORTH, _BOX_CELL_DEGREES)))

    lon, lat = col("lon"), col("lat")
    cell = {
        "_x": grid_index(lon, _BOX_CELL_DEGREES),
        "_y": grid_index(lat, _BOX_CELL_DEGREES),
    }
    candidates = points.withColumns(cell).join(box_cells, list(cell))
    return candidates.filter(
        BoundingBox(west, south, east, north).contains(lon, lat)
    ).drop(*cell)


def locate_in_outlines(points: DataFrame, countries: DataFrame) -> DataFrame:
    """Add `located_code`: the lowest `country_code` whose `outline` contains the point, or null.

    Outlines are planar rings, tested with the even-odd rule and including their boundary.
    Only edges at a point's latitude affect the test, so edges are indexed by latitude band.
    """
    lon = col("lon").cast("double")
    lat = col("lat").cast("double")
    matching_slices = F.filter(
        "_slices",
        lambda part: lon.between(part["west"], part["east"])
        & _contains_point(part["edges"], lon, lat),
    )
    return (
        points.withColumn("_band", grid_index(lat, _BAND_DEGREES))
        .join(materialize(_outline_bands(countries)), "_band", "left")
        .withColumn("located_code", array_min(matching_slices["country_code"]))
        .drop("_band", "_slices")
    )


def nearest_towns(
    points: DataFrame, gazetteer: DataFrame, radius_km: float
) -> DataFrame:
    """Add the nearest `town_id` within `radius_km`, or null, to each distinct row.

    Ties go to the lowest id. The grid is 3D Cartesian, so the poles and the antimeridian need no
    special handling. Each town is replicated to every cell that its search radius can overlap.
    """
    towns = gazetteer.filter(is_valid_lon_lat(col("lon"), col("lat"))).select(
        "town_id", col("lon").alias("_town_lon"), col("lat").alias("_town_lat")
    )
    town_lon = col("_town_lon")
    town_lat = col("_town_lat")
    for axis, index in _grid_cell_3d(town_lon, town_lat, radius_km).items():
        towns = towns.withColumn(axis, explode(sequence(index - 1, index + 1)))

    lon = col("lon").cast("double")
    lat = col("lat").cast("double")
    cell = _grid_cell_3d(lon, lat, radius_km)
    candidates = points.withColumns(cell).join(materialize(towns), list(cell), "left")
    town_in_radius = when(col("_km") <= radius_km, struct("_km", "town_id"))
    return (
        candidates.withColumn("_km", great_circle_km(lon, lat, town_lon, town_lat))
        .groupBy(*points.columns)
        .agg(F.min(town_in_radius)["town_id"].alias("town_id"))
    )


def _cells_between(low: Column, high: Column, limit: float, cell_size: float) -> Column:
    """Return the cell indices covering a range clamped to +/-`limit`, or null if there are none."""
    first, last = (
        grid_index(greatest(least(bound, lit(limit)), lit(-limit)), cell_size)
        for bound in (low, high)
    )
    return when(first <= last, sequence(first, last))


def _grid_cell_3d(lon: Column, lat: Column, cell_km: float) -> dict[str, Column]:
    cos_lat = cos(radians(lat))
    unit_vector = {
        "_x": cos_lat * cos(radians(lon)),
        "_y": cos_lat * sin(radians(lon)),
        "_z": sin(radians(lat)),
    }
    return {
        axis: grid_index(coord * EARTH_RADIUS_KM, cell_km)
        for axis, coord in unit_vector.items()
    }


def _outline_bands(countries: DataFrame) -> DataFrame:
    """Index the edges of valid outlines by latitude band, with one slice per country in a band."""
    ring = col("outline")
    is_finite = forall(
        ring, lambda vertex: F.abs(vertex["lon"]) + F.abs(vertex["lat"]) < math.inf
    )
    edges = transform(
        ring,
        lambda vertex, i: struct(
            vertex.alias("a"), ring[(i + 1) % size(ring)].alias("b")
        ),
    )
    min_lat = least("a.lat", "b.lat")
    max_lat = greatest("a.lat", "b.lat")
    return (
        countries.filter((size(ring) >= 3) & is_finite)
        .select("country_code", inline(edges))
        .withColumn(
            "_band", explode(_cells_between(min_lat, max_lat, _NORTH, _BAND_DEGREES))
        )
        .groupBy("_band", "country_code")
        .agg(
            F.min(least("a.lon", "b.lon")).alias("west"),
            F.max(greatest("a.lon", "b.lon")).alias("east"),
            collect_list(struct("a", "b")).alias("edges"),
        )
        .groupBy("_band")
        .agg(
            collect_list(struct("country_code", "west", "east", "edges")).alias(
                "_slices"
            )
        )
    )


def _contains_point(edges: Column, lon: Column, lat: Column) -> Column:
    """Test point-in-polygon by casting a ray due east. Points on an edge count as inside."""

    def cross_product(edge: Column) -> Column:
        a, b = edge["a"], edge["b"]
        return (b["lon"] - a["lon"]) * (lat - a["lat"]) - (b["lat"] - a["lat"]) * (
            lon - a["lon"]
        )

    def in_bounds(edge: Column, axis: str, value: Column) -> Column:
        endpoints = edge["a"][axis], edge["b"][axis]
        return value.between(least(*endpoints), greatest(*endpoints))

    def is_on_edge(edge: Column) -> Column:
        return (
            in_bounds(edge, "lon", lon)
            & in_bounds(edge, "lat", lat)
            & (cross_product(edge) == 0)
        )

    def crosses_ray(edge: Column) -> Column:
        starts_above = edge["a"]["lat"] > lat
        ends_above = edge["b"]["lat"] > lat
        return (starts_above != ends_above) & ((cross_product(edge) > 0) == ends_above)

    return (size(F.filter(edges, crosses_ray)) % 2 == 1) | exists(edges, is_on_edge)
