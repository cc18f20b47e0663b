"""Tests that check reports on small synthetic datasets against hand-computed results."""

import json

import pytest

from placefeed.catalog import QUERIES
from placefeed.defaults import HOME_BBOX
from tests.comparing import assert_rows
from tests.samples import (
    timestamp_at,
    make_feed_line,
    make_payload,
    post,
    topic_record,
    write_tables,
)

MONDAY = timestamp_at().date()
TUESDAY = timestamp_at(days=1).date()


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: QUERIES[query_name](
        spark, write_tables(tmp_path, **tables)
    )


def make_posts_with_duplicate(*post_kwargs):
    """Build one post per kwargs dict, with ids starting at 0, plus a duplicate of the first."""
    rows = [post(post_id, **kwargs) for post_id, kwargs in enumerate(post_kwargs)]
    return [*rows, rows[0]]


def make_offset_commits(*rows):
    columns = "partition_no", "next_offset", "committed_at"
    return [
        {"group_name": "g", "topic": "tweets", **dict(zip(columns, row))}
        for row in rows
    ]


TOPIC_RECORDS = [
    topic_record(3, "ї", timestamp_at(hours=2)),
    topic_record(4, None, timestamp_at(hours=3)),
    topic_record(7, "abc", timestamp_at(hours=1)),
    topic_record(5, "", partition=1),
]


def test_partition_end_is_max_offset_plus_one_regardless_of_timestamp(run):
    assert_rows(
        run("partition_ends", topic_records=TOPIC_RECORDS),
        [
            ("tweets", 0, 3, 8, 3, 5, timestamp_at(hours=1)),
            ("tweets", 1, 5, 6, 1, 0, timestamp_at()),
        ],
    )


def test_offset_gaps_are_reported_only_between_records(run):
    gaps_df = run("offset_gaps", topic_records=TOPIC_RECORDS)
    assert_rows(
        gaps_df, [("tweets", 0, 5, 6, 2, timestamp_at(hours=3), timestamp_at(hours=1))]
    )


def test_consumer_lag_uses_latest_commit_and_breaks_ties_by_max_offset(run):
    commits = make_offset_commits(
        (0, 8, timestamp_at()),
        (0, 3, timestamp_at(days=1)),
        (0, 4, timestamp_at(days=1)),
        (9, 1, timestamp_at()),
    )
    assert_rows(
        run("consumer_lag", topic_records=TOPIC_RECORDS, offset_commits=commits),
        [
            ("g", "tweets", 0, 4, 8, 2, timestamp_at(hours=1)),
            ("g", "tweets", 1, None, 6, 1, timestamp_at()),
        ],
    )


def test_commit_rewind_requires_strictly_lower_offset(run):
    commits = make_offset_commits(
        (0, 8, timestamp_at()),
        (0, 3, timestamp_at(days=1)),
        (0, 5, timestamp_at(days=1)),
        (0, 5, timestamp_at(days=2)),
    )
    rewinds_df = run("commit_rewinds", offset_commits=commits)
    assert_rows(rewinds_df, [("g", "tweets", 0, timestamp_at(days=1), 8, 5, 3)])


def test_schema_drift_counts_null_fields_as_present_but_not_populated(run):
    payloads = [
        {"id": 1, "user": {"Name": None}},
        {"id": 1, "user": None},
        {"text": "no post"},
    ]
    records = [
        topic_record(n, json.dumps(payload), timestamp_at(hours=n))
        for n, payload in enumerate(payloads)
    ]
    assert_rows(
        run("schema_drift", topic_records=records),
        [
            ("id", True, 2, 2, timestamp_at(), timestamp_at(hours=1)),
            ("user", True, 2, 1, timestamp_at(), timestamp_at(hours=1)),
            ("user.Name", False, 1, 0, timestamp_at(), timestamp_at()),
        ],
    )


def test_reconciliation_compares_first_record_truncated_to_column_width(run):
    source_posts = [
        post(1, text="x" * 201),
        post(1, text="later"),
        post(2, location="Town"),
        post(3),
    ]
    serving_fields = {
        "event_time": timestamp_at(),
        "screen_name": "user1",
        "country": "Someland",
        "text": "x" * 200,
    }
    mismatches_df = run(
        "serving_reconcile",
        topic_records=[
            topic_record(n, make_payload(row)) for n, row in enumerate(source_posts)
        ],
        serving_by_id=[
            {"id": n, "country_code": "UA", **serving_fields} for n in (1, 2, 4)
        ],
    )
    assert_rows(
        mismatches_df,
        [(2, "differs", "text,location"), (3, "missing", None), (4, "extra", None)],
    )


def test_top_hashtags_breaks_tenth_place_tie_alphabetically(run):
    posts = make_posts_with_duplicate(
        dict(tags=[*"abcdefghijk", None]), dict(tags="Kk"), dict(tags="z", code=None)
    )
    expected_home_rows = [
        ("UA", MONDAY, rank, tag, 1 + (tag == "k"))
        for rank, tag in enumerate("kabcdefghi", 1)
    ]
    assert_rows(
        run("top_hashtags", post_archive=posts),
        [*expected_home_rows, (None, MONDAY, 1, "z", 1)],
    )


def test_trending_hashtag_requires_three_posts_and_day_over_day_growth(run):
    monday_kwargs = [dict(tags=tags) for tags in ("abc", "abc", "ab", None)]
    posts = make_posts_with_duplicate(
        *monday_kwargs, *[dict(tags="ac", time=timestamp_at(days=1))] * 3
    )
    assert_rows(
        run("trending_hashtags", post_archive=posts),
        [
            (MONDAY, 1, "a", 3, 0, 4.0),
            (MONDAY, 2, "b", 3, 0, 4.0),
            (TUESDAY, 1, "c", 3, 2, 4 / 3),
        ],
    )


def test_hashtag_groups_require_two_cooccurrences_and_break_label_ties_alphabetically(
    run,
):
    posts = make_posts_with_duplicate(
        *(dict(tags=tags) for tags in ("xy", "ab", "ab", "cd", "cd", "d", [None]))
    )
    assert_rows(
        run("hashtag_groups", post_archive=posts),
        [("a", 2, "a", 2), ("b", 2, "a", 2), ("c", 2, "d", 2), ("d", 3, "d", 2)],
    )


def test_daily_sentiment_uses_latest_weight_and_includes_zero_scores(run):
    entries = [("good", 5), ("GOOD", 2), ("good", None), ("bad", -2)]
    lexicon = [
        {"entry_id": n, "term": term, "weight": weight}
        for n, (term, weight) in enumerate(entries)
    ]
    posts = make_posts_with_duplicate(
        *(dict(text=text) for text in ("Good good!", "good bad", None, "bad goods"))
    )
    sentiment_df = run("daily_sentiment", post_archive=posts, sentiment_lexicon=lexicon)
    assert_rows(sentiment_df, [("UA", MONDAY, 4, 1, 1, 0.5)])


def test_heavy_poster_threshold_includes_exactly_four_times_mean(run):
    seconds = [0, 0, 1, 3, 6, 10, 15, 86_400]
    sources = ["b", "a", "b", "a", *[None] * 4]
    heavy_poster_kwargs = [
        dict(time=timestamp_at(seconds=n), source=source)
        for n, source in zip(seconds, sources)
    ]
    posts = make_posts_with_duplicate(
        *heavy_poster_kwargs,
        *(dict(author=author) for author in (2, 3, 4, 5, 6, 7, None)),
    )
    assert_rows(run("heavy_posters", post_archive=posts), [(1, 8, 8 / 14, 2, 3.0, "a")])


def test_volume_spike_threshold_includes_exactly_three_times_baseline(run):
    spike_kwargs = [
        dict(time=timestamp_at(days=1), tags=tags)
        for tags in ("b", "a", None, "", "", "")
    ]
    other_country_kwargs = [
        dict(time=timestamp_at(days=1), code=code) for code in ["PL"] * 4 + [None] * 9
    ]
    posts = make_posts_with_duplicate(*spike_kwargs, *other_country_kwargs, *[{}] * 48)
    assert_rows(
        run("volume_spikes", post_archive=posts),
        [("UA", timestamp_at(days=1), 6, 2.0, "a")],
    )


def test_place_silences_includes_twelve_hour_gap_at_four_times_mean(run):
    hours = [0, 0, 2, 4, 6, 8, 10, 12, 15, 27]
    posts = make_posts_with_duplicate(
        *(dict(time=timestamp_at(hours=n)) for n in hours),
        dict(time=timestamp_at(hours=20), code=None),
    )
    expected_gap = (
        "UA",
        "Sometown",
        timestamp_at(hours=15),
        timestamp_at(hours=27),
        43_200,
        10_800.0,
    )
    assert_rows(run("place_silences", post_archive=posts), [expected_gap])


def test_grid_cell_requires_three_non_null_authors_and_includes_west_and_south_edges(
    run,
):
    dense_cell_kwargs = [
        dict(author=author, point=[-0.25, 0.5]) for author in (1, 2, 3, None)
    ]
    sparse_cell_kwargs = [
        dict(author=author, point=[-0.26, 0.5]) for author in (1, 2, 2, None)
    ]
    assert_rows(
        run(
            "geo_density",
            post_archive=make_posts_with_duplicate(
                *dense_cell_kwargs, *sparse_cell_kwargs
            ),
        ),
        [(MONDAY, -1, 2, 4, 3)],
    )


def test_geotag_coverage_counts_only_valid_points(run):
    points = [180, 90], [181, 0]
    posts = make_posts_with_duplicate(
        *(
            dict(point=point, **overrides)
            for point in points
            for overrides in ({}, {"place": None})
        )
    )
    assert_rows(
        run("geotag_coverage", post_archive=[*posts, post(9, created_at=None)]),
        [(MONDAY, 4, 1, 1, 1, 1, 0.5, 0.75), (None, 1, 0, 0, 1, 0, 0.0, 1.0)],
    )


def test_spillover_includes_bounding_box_corner(run):
    corner = [HOME_BBOX.west, HOME_BBOX.north]
    posts = make_posts_with_duplicate(
        *(dict(point=corner, code=code) for code in ("UA", "UA", "ua", None))
    )
    assert_rows(
        run("box_spillover", post_archive=[*posts, post(9, point=[22.08, 50])]),
        [("UA", 2, 1, 0.5), ("ua", 1, 1, 0.25), (None, 1, 1, 0.25)],
    )


def test_reply_join_matches_delays_from_zero_to_one_hour_inclusive(run):
    delays = {2: 0, 3: 3600, 4: 3601, 5: -1}
    posts = [post(1, timestamp_at(seconds=899), in_reply_to_status_id=1)] + [
        post(
            post_id,
            timestamp_at(seconds=899 + delay),
            author=None if post_id == 3 else 1,
            in_reply_to_status_id=1,
        )
        for post_id, delay in delays.items()
    ]
    assert_rows(
        run("reply_pairs_stream", post_archive=posts * 2),
        [
            (2, 1, timestamp_at(seconds=899), 0, True),
            (3, 1, timestamp_at(seconds=4499), 3600, None),
        ],
    )


def test_feed_health_assigns_each_line_to_one_category(run):
    notices = ['{"delete": {"status": {"id": 1}}}', '{"limit": {"track": 7}}', "{}"]
    lines = [
        make_feed_line(n, text)
        for n, text in enumerate([None, " ", "[1]", '{"id": 1}', *notices])
    ]
    assert_rows(
        run(
            "feed_health",
            feed_lines=[*lines, make_feed_line(9, "", timestamp_at(hours=1))],
        ),
        [
            (timestamp_at(), 7, 2, 1, 1, 1, 1, 1, 7),
            (timestamp_at(hours=1), 1, 1, 0, 0, 0, 0, 0, None),
        ],
    )


def test_resends_are_attributed_to_first_send_date(run):
    messages = [(1, "a", 0), (1, "a", 0), (2, "a", 1), (2, "b", 25), (3, None, 24)]
    records = [
        topic_record(
            n, make_payload(post(post_id, text=text)), timestamp_at(hours=hour)
        )
        for n, (post_id, text, hour) in enumerate(messages)
    ]
    delays_df = run("resend_delays", topic_records=records)
    assert_rows(delays_df, [(MONDAY, 2, 2, 1, 86_400), (TUESDAY, 1, 0, 0, 0)])


def test_required_column_width_is_99th_percentile_length(run):
    posts = make_posts_with_duplicate(
        dict(text="x" * 300), dict(text=None), *[dict(text="😀" * 200)] * 99
    )
    sizing_df = run("width_sizing", post_archive=posts).filter("column_name = 'text'")
    assert_rows(sizing_df, [("text", 200, 100, 1, 200, 300)])


def test_point_quality_assigns_each_point_to_one_category(run):
    points = {
        "zero": [0, 0],
        "plausible": [20, 44],
        "swapped": [50, 30],
        "elsewhere": [1, 1],
    }
    edge_case_kwargs = dict(point=[30, None]), dict(point=[1, 1], code=None)
    posts = make_posts_with_duplicate(
        *(dict(point=point) for point in points.values()), *edge_case_kwargs
    )
    bbox = {
        "country_code": "UA",
        "west": 20.0,
        "south": 44.0,
        "east": 40.0,
        "north": 52.0,
    }
    assert_rows(
        run("point_quality", post_archive=posts, country_boxes=[bbox]),
        [(None, category, 1, 1) for category in (*points, "invalid", "unchecked")],
    )
