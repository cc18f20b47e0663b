"""Edge case tests for the time, geospatial and text functions."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import lit

from placefeed.functions.geo import great_circle_km, format_point, to_valid_point
from placefeed.functions.text import hashtags_text, link_host, tag_set, tokens
from placefeed.functions.times import post_time, utc_day, utc_hour, week_start
from placefeed.operators.flattening import (
    flatten_posts,
    overlong_values,
    to_scalar_rows,
    to_serving_rows,
)
from tests.comparing import assert_rows
from tests.samples import timestamp_at, create_df, post


def assert_function_outputs(spark, data_type, function, cases):
    df = create_df(spark, f"value {data_type}", [(value,) for value, _ in cases])
    assert_rows(df.select("value", function("value")), cases)


def test_parses_only_valid_timestamps_in_feed_format(spark):
    cases = [
        ("Mon Mar 04 05:00:07 +0200 2024", timestamp_at(hours=3, seconds=7)),
        ("sun MAR 03 18:30:00 -0530 2024", timestamp_at()),
        ("Fri Mar 04 00:00:00 +0000 2024", timestamp_at()),
        ("Thu Feb 29 00:00:00 +0000 2024", timestamp_at(days=-4)),
        ("Wed Feb 29 00:00:00 +0000 2023", None),
        ("Mon Mar 04 24:00:00 +0000 2024", None),
        ("Mon Mar 04 23:59:60 +0000 2024", None),
        ("Mon Mar 04 00:00:00 +0060 2024", None),
        ("Mon Mzr 04 00:00:00 +0000 2024", None),
        ("Mon Mar 4 00:00:00 +0000 2024", None),
        ("Mon Mar 04 00:00:00 +0000 2024 UTC", None),
        ("Mon Mar 04 00:00:00 +0000 2024\n", None),
        ("2024-03-04T00:00:00Z", None),
        (None, None),
    ]
    assert_function_outputs(spark, "string", post_time, cases)


def test_floors_timestamps_to_utc_hour_day_and_week(spark):
    timestamps = [
        timestamp_at(days=7, microseconds=-1),
        datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC),
    ]
    df = create_df(spark, "t timestamp", zip(timestamps))
    assert_rows(
        df.select(utc_hour("t"), utc_day("t"), week_start(utc_day("t"))),
        [
            (timestamp_at(days=6, hours=23), date(2024, 3, 10), date(2024, 3, 4)),
            (
                datetime(1969, 12, 31, 23, tzinfo=UTC),
                date(1969, 12, 31),
                date(1969, 12, 29),
            ),
        ],
    )


def test_formats_points_with_six_decimals(spark):
    cases = [
        ([30.5234, 50.5], "30.523399,50.500000"),
        ([0.0078125, -0.0078125, 9.0], "0.007813,-0.007813"),
        ([-180.0, 90.0], "-180.000000,90.000000"),
        ([0.0, -1e-9], "0.000000,0.000000"),
        *(
            (invalid, None)
            for invalid in (
                None,
                [],
                [1.0],
                [1.0, None],
                [1.0, 91.0],
                [float("nan"), 1.0],
            )
        ),
    ]
    df = create_df(spark, "point array<float>, text string", cases)
    assert_rows(
        df.select("text", format_point(to_valid_point("point"))),
        [(text, text) for _, text in cases],
    )


def test_great_circle_distance_across_antimeridian(spark):
    one_degree_km = great_circle_km(*map(lit, (179.5, 0.0, -179.5, 0.0)))
    assert spark.range(1).select(one_degree_km).first()[0] == pytest.approx(
        111.19493, abs=1e-5
    )


def test_tokenizes_unicode_and_preserves_combining_marks(spark):
    cases = [
        ("ПРИВІТ, ada_2! муки́😀#x2 x2", ["привіт", "ada_2", "муки́", "x2", "x2"]),
        (None, []),
    ]
    assert_function_outputs(spark, "string", tokens, cases)


def test_converts_hashtags_to_set_and_text(spark):
    raw_tags = ["b", None, "Київ", "B"]
    assert_function_outputs(
        spark, "array<string>", tag_set, [(raw_tags, ["b", "київ"]), (None, [])]
    )
    assert_function_outputs(
        spark,
        "array<string>",
        hashtags_text,
        [(raw_tags, "b,Київ,B"), ([], ""), (None, None)],
    )


def test_extracts_host_from_url(spark):
    cases = [
        ("HTTP://WWW.A.example:80/x y", "a.example"),
        ("https://www.www.a.example?q", "www.a.example"),
        ("https://www./", None),
        ("ftp://a.example", None),
        (None, None),
    ]
    assert_function_outputs(spark, "string", link_host, cases)


def test_post_with_null_structs_flattens_to_nulls(spark):
    assert_rows(
        flatten_posts(create_df(spark, "post_archive", [{"id": 1}])), [(None,) * 8]
    )


def test_length_limits_count_code_points(spark):
    posts_df = create_df(
        spark,
        "post_archive",
        [post(1, text="😀" * 200), post(2, text=" " + "😀" * 200)],
    )
    assert_rows(
        to_serving_rows(posts_df).select("text"), [("😀" * 200,), (" " + "😀" * 199,)]
    )
    violations_df = to_scalar_rows(posts_df, "id").select("id", overlong_values())
    assert_rows(violations_df, [(1, []), (2, [("text", 201, 200)])])
