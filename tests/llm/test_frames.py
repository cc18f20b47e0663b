"""Tests for sampling, skewed joins and probability calibration."""

import numpy as np
import pytest
from pyspark.sql.functions import col, greatest, lit

from placefeed.llm import frames
from placefeed.llm.calibration import fit_platt_scaling, sigmoid
from placefeed.llm.frames import bounded_sample, broadcast_if_small, join_skewed
from placefeed.operators.skew import salt
from tests.comparing import assert_rows, collect_sorted_rows


def test_sample_is_bounded_per_stratum_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr("id < 7 AS rare", "id % 3000 AS n")
    sample = collect_sorted_rows(bounded_sample(df, 50, by="rare"))
    assert [rare for rare, _ in sample] == [False] * 50 + [True] * 7
    assert len(set(sample)) == 57
    assert_rows(bounded_sample(df.repartition(3), 50, by="rare"), sample)
    assert bounded_sample(df.limit(0), 50).collect() == []


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_broadcasts_only_within_size_limit(spark, monkeypatch, limit):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", limit)
    skewed_df = spark.range(300).select(
        "id", greatest(col("id") - 200, lit(0)).alias("key")
    )
    lookup_df = spark.range(0, 200, 2).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )
    joined_df = join_skewed(skewed_df.select("*", salt("id")), lookup_df, "key").select(
        "id", "found"
    )
    assert_rows(
        joined_df,
        collect_sorted_rows(skewed_df.join(lookup_df, "key").select("id", "found")),
    )
    for result_df in (
        joined_df,
        skewed_df.join(broadcast_if_small(lookup_df.select("key")), "key"),
    ):
        assert (
            "broadcast" in result_df._jdf.queryExecution().analyzed().toString()
        ) == bool(limit)


def test_calibration_recovers_true_coefficients():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=20_000)
    labels = rng.random(len(scores)) < sigmoid(2 * scores - 1)
    assert fit_platt_scaling(scores, labels, np.ones(len(scores))) == pytest.approx(
        (2, -1), abs=0.1
    )


def test_calibration_is_finite_for_separable_and_missing_classes():
    scores = np.array([-1.0, -0.5, 0.5, 1.0])
    ones = np.ones(4)
    assert 0 < fit_platt_scaling(scores, scores > 0, ones)[0] < 10
    assert fit_platt_scaling(ones, ones > 0, ones) == pytest.approx(
        (0, np.log(5)), abs=0.01
    )
