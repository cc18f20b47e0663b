"""Test spatial joins against brute-force results on edge cases for grid indexing."""

from fractions import Fraction
from itertools import pairwise, product
from random import Random

import numpy as np

from placefeed.operators.spatial import locate_in_outlines, nearest_towns
from tests.comparing import assert_rows
from tests.samples import create_df


def to_unit_vectors(points):
    lon, lat = np.radians(points).T
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
    )


def ring_contains_point(ring, x, y):
    crossings = 0
    for (ax, ay), (bx, by) in pairwise([*ring, ring[0]]):
        is_collinear = (bx - ax) * (y - ay) == (by - ay) * (x - ax)
        if is_collinear and (ax - x) * (bx - x) + (ay - y) * (by - y) <= 0:
            return True
        if (ax > x) != (bx > x):
            crossings += y < ay + Fraction((by - ay) * (x - ax), bx - ax)
    return crossings % 2 == 1


def test_nearest_towns_at_antimeridian_and_poles(spark):
    rng = Random(4)

    def generate_point():
        near_antimeridian = rng.choice([-1, 1]) * rng.uniform(179.3, 180), rng.uniform(
            -0.7, 0.7
        )
        near_pole = rng.uniform(-180, 180), rng.choice([-1, 1]) * rng.uniform(89.3, 90)
        return rng.choice([near_antimeridian, near_pole])

    points = [generate_point() for _ in range(2000)]
    towns = [generate_point() for _ in range(40)]
    distances_km = 6371 * np.arccos(
        np.clip(to_unit_vectors(points) @ to_unit_vectors(towns).T, -1, 1)
    )
    nearest_town_ids = [
        int(row.argmin()) if row.min() <= 25 else None for row in distances_km
    ]
    gazetteer = [
        {"town_id": n, "lon": lon, "lat": lat} for n, (lon, lat) in enumerate(towns)
    ]

    result_df = nearest_towns(
        create_df(spark, "lon double, lat double", points),
        create_df(spark, "gazetteer", gazetteer),
        25,
    )
    assert None in nearest_town_ids
    assert_rows(
        result_df,
        [(*point, town_id) for point, town_id in zip(points, nearest_town_ids)],
    )


def test_point_in_polygon_with_self_intersecting_and_overlapping_rings(spark):
    rng = Random(6)
    grid = list(product(range(-8, 9), repeat=2))
    rings = {code: rng.choices(grid, k=7) for code in "ABC"}
    countries = [
        {"country_code": code, "outline": [{"lon": x, "lat": y} for x, y in ring]}
        for code, ring in rings.items()
    ]
    result_df = locate_in_outlines(
        create_df(spark, "lon float, lat float", grid),
        create_df(spark, "country_boxes", countries),
    )
    matching_codes = (
        [code for code in rings if ring_contains_point(rings[code], *point)]
        for point in grid
    )
    expected = [
        (*point, min(codes, default=None)) for point, codes in zip(grid, matching_codes)
    ]
    assert_rows(result_df, expected)
