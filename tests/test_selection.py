"""Test the predicates used to filter posts."""

import hashlib
from itertools import product

import pytest

from placefeed.defaults import HOME_BBOX
from placefeed.functions.geo import BoundingBox
from placefeed.operators import selection
from tests.samples import create_df, post


def get_matching_ids(spark, condition, *posts):
    return {
        row.id
        for row in create_df(spark, "post_archive", posts).filter(condition).collect()
    }


def test_country_and_profile_location_filters_match_different_posts(spark):
    posts = (
        post(1, location="Kyiv"),
        post(2, code="PL", location="UA"),
        post(3, code="ua"),
    )
    assert get_matching_ids(spark, selection.in_country("UA"), *posts) == {1}
    assert get_matching_ids(spark, selection.with_profile_location("UA"), *posts) == {2}


def test_bounding_box_includes_corners(spark):
    corners = product(
        (HOME_BBOX.west, HOME_BBOX.east), (HOME_BBOX.south, HOME_BBOX.north)
    )
    excluded_points = [[22.0856, 50.0], [50.5, 30.5], [30.5], None]
    posts = [
        post(n, point=point) for n, point in enumerate([*corners, *excluded_points])
    ]
    assert get_matching_ids(spark, selection.in_box(HOME_BBOX), *posts) == {0, 1, 2, 3}


def test_bounding_box_can_cross_antimeridian(spark):
    posts = [post(lon, point=[lon, 0]) for lon in (-180, -170, -169, 0, 169, 170, 180)]
    assert get_matching_ids(
        spark, selection.in_box(BoundingBox(170, -5, -170, 5)), *posts
    ) == {-180, -170, 170, 180}


def test_region_filter_allows_missing_coordinates_and_excludes_other_countries(spark):
    point_in_bbox = [30, 50]
    posts = (
        post(1),
        post(2, point=point_in_bbox),
        post(3, code="MD", point=point_in_bbox),
        post(4, point=[0, 0]),
    )
    assert get_matching_ids(spark, selection.in_region(HOME_BBOX, "UA"), *posts) == {
        1,
        2,
    }


@pytest.mark.parametrize(
    ("terms", "expected"),
    [
        ("#eth, Ada ,", {1, 2, 5}),
        ("eth", {1, 3}),
        ("#ada", {5}),
        ("", set()),
        ("ada eth", set()),
    ],
)
def test_keywords_match_tokens_and_hashtags_but_hashtags_match_only_hashtags(
    spark, terms, expected
):
    posts = (
        post(1, text=None, tags=[None, "ETH"]),
        post(2, text="@ADA!", tags=None),
        post(3, text="eth"),
        post(4, text="Canada ada_2"),
        post(5, tags=["ada"]),
    )
    assert get_matching_ids(spark, selection.matching_terms(terms), *posts) == expected


@pytest.mark.parametrize(
    ("fraction", "seed"), [(0, 1), (0.1, 42), (0.5, 42), (0.5, 7), (1, 1)]
)
def test_sampling_depends_only_on_id_and_seed(spark, fraction, seed):
    ids = range(2**60, 2**60 + 300)
    hash_fractions = {
        n: int(hashlib.md5(f"{n}:{seed}".encode()).hexdigest()[:8], 16) / 2**32
        for n in ids
    }
    sampled_ids = get_matching_ids(
        spark, selection.in_sample(fraction, seed), post(None), *map(post, ids)
    )
    assert sampled_ids == {n for n in ids if hash_fractions[n] < fraction}
