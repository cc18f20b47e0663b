"""Tests that approximate aggregations stay within their stated error bounds."""

from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, struct, timestamp_millis, unix_millis

from placefeed.catalog import QUERIES
from placefeed.plans.activity import estimates
from tests.comparing import assert_rows, collect_sorted_rows, select
from tests.samples import timestamp_at, format_feed_timestamp


def group_authors_by(data_dir, columns, condition):
    groups = defaultdict(set)
    query = f"SELECT author_id, {columns} FROM posts WHERE author_id IS NOT NULL AND {condition}"
    for author_id, *key in select(data_dir, query):
        groups[tuple(key)].add(author_id)
    return dict(groups)


def test_active_author_counts_are_exact_for_small_groups(spark, tables):
    daily_authors = group_authors_by(tables, "country_code, day", "day IS NOT NULL")
    expected = []
    for (code, day), authors in daily_authors.items():
        weekly_authors = set().union(
            *(daily_authors.get((code, day - timedelta(lag)), ()) for lag in range(7))
        )
        expected.append((code, day, len(authors), len(weekly_authors)))
    assert_rows(QUERIES["approx_active_authors"](spark, tables), expected)


def test_overlap_counts_are_exact_for_small_groups(spark, tables):
    authors = group_authors_by(tables, "country_code", "country_code IS NOT NULL")
    expected = [
        (*a, *b, len(authors[a] | authors[b]), len(authors[a] & authors[b]))
        for a, b in combinations(sorted(authors), 2)
    ]
    assert_rows(QUERIES["approx_country_overlap"](spark, tables), expected)


def test_large_group_sketches_have_bounded_size_and_ignore_duplicates(spark):
    def create_authors_df(country_code, start_id, end_id):
        place = struct(lit(country_code).alias("country_code"))
        return spark.range(start_id, end_id).withColumns(
            {"author_id": col("id"), "place": place}
        )

    archive_df = create_authors_df("A", 0, 600_000).union(
        create_authors_df("B", 400_000, 1_000_000)
    )
    sketches_df = estimates.sketch_authors(archive_df.coalesce(1), "country_code")
    duplicate_input_sketches_df = estimates.sketch_authors(
        archive_df.union(archive_df).repartition(5), "country_code"
    )
    [overlap] = collect_sorted_rows(estimates.estimate_overlaps(sketches_df))

    assert overlap[2:] == pytest.approx((1_000_000, 200_000), abs=20_000)
    assert collect_sorted_rows(
        estimates.estimate_overlaps(duplicate_input_sketches_df)
    ) == [overlap]
    assert all(
        len(row.sketch) <= 8 * 2**estimates.SKETCH_BITS + 64
        for row in sketches_df.collect()
    )


def assert_quantiles_within_tolerance(result_df, delays_by_day):
    rows = collect_sorted_rows(result_df)
    assert [row[0] for row in rows] == sorted(delays_by_day)
    for day, post_count, *quantiles, max_delay in rows:
        delays = delays_by_day[day]
        assert (post_count, max_delay) == (len(delays), max(delays))
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
            assert estimate in delays
            assert (
                sum(delay < estimate for delay in delays)
                <= (probability + 0.002) * post_count
            )
            assert (
                sum(delay <= estimate for delay in delays)
                >= (probability - 0.002) * post_count
            )


def test_delay_quantiles(spark, tables):
    delays_by_day = defaultdict(list)
    query = "SELECT received_at, event_time FROM posts WHERE event_time IS NOT NULL"
    for received_at, event_time in select(tables, query):
        delays_by_day[received_at.date()].append(
            (received_at - event_time) // timedelta(milliseconds=1)
        )
    assert_quantiles_within_tolerance(
        QUERIES["approx_delay_quantiles"](spark, tables), delays_by_day
    )


def test_delay_quantiles_when_input_exceeds_sketch_capacity(spark):
    archive_df = spark.range(200_000, numPartitions=16).select(
        "id",
        lit(format_feed_timestamp(timestamp_at())).alias("created_at"),
        timestamp_millis(unix_millis(lit(timestamp_at())) + col("id")).alias(
            "received_at"
        ),
    )
    assert_quantiles_within_tolerance(
        estimates.estimate_delays(archive_df), {timestamp_at().date(): range(200_000)}
    )
