"""Geospatial expressions for points, bounding boxes, grids and distances."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    concat,
    cos,
    floor,
    get,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_KM = 6371.0


class BoundingBox(NamedTuple):
    """A bounding box in degrees. It crosses the antimeridian when `west` exceeds `east`."""

    west: float | Column
    south: float | Column
    east: float | Column
    north: float | Column

    def contains(self, lon: Column, lat: Column) -> Column:
        """Return whether a point is inside the box or on its boundary.

        Coordinates are 32-bit floats, so the bounds are cast to the same precision. Otherwise
        rounding could place a point on the boundary just outside the box.
        """
        west, south, east, north = (lit(bound).cast("float") for bound in self)
        in_wrapped_range = (west > east) & ((lon >= west) | (lon <= east))
        return lat.between(south, north) & (lon.between(west, east) | in_wrapped_range)


def is_valid_lon_lat(lon: Column, lat: Column) -> Column:
    """Return whether both coordinates are in range. NaN is treated as invalid."""
    return lon.between(-180, 180) & lat.between(-90, 90)


def to_valid_point(coordinates: Column | str = "coordinates.coordinates") -> Column:
    """Convert the first two array elements to a `(lon, lat)` struct, or null if invalid."""
    lon = get(coordinates, 0)
    lat = get(coordinates, 1)
    return when(is_valid_lon_lat(lon, lat), struct(lon.alias("lon"), lat.alias("lat")))


def format_point(point: Column) -> Column:
    """Format a point as `lon,lat` with six decimal places, rounding half away from zero."""
    lon, lat = (
        point[axis].cast("double").cast("decimal(9,6)").cast("string")
        for axis in ("lon", "lat")
    )
    return concat(lon, lit(","), lat)


def grid_index(coordinate: Column, cell_size: float) -> Column:
    """Return the grid cell index of a coordinate. Each cell includes its lower bound."""
    return floor(coordinate.cast("double") / cell_size).cast("int")


def grid_cell(cell_size: float) -> tuple[Column, Column]:
    """Return a post's `cell_x` and `cell_y` on a square grid, or nulls without a valid point."""
    point = to_valid_point()
    cell_x = grid_index(point["lon"], cell_size)
    cell_y = grid_index(point["lat"], cell_size)
    return cell_x.alias("cell_x"), cell_y.alias("cell_y")


def great_circle_km(
    lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column
) -> Column:
    """Compute the haversine distance in kilometres.

    Differences are taken in degrees, so symmetric points give exactly equal distances.
    """
    delta_lon = F.abs(lon_a - lon_b)
    lon_term = sin(radians(least(delta_lon, 360 - delta_lon)) / 2)
    lat_term = sin(radians(F.abs(lat_a - lat_b)) / 2)
    haversine = (
        lat_term * lat_term
        + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term * lon_term
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))
