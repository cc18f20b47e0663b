"""Test the ML models against held-out data, synthetic patterns and their documented properties."""

from collections import Counter, defaultdict
from random import Random
from timeit import repeat

import numpy as np
import pytest

from placefeed.catalog import QUERIES
from placefeed.operators.text_classifier import TextClassifier
from placefeed.plans.learning import centres, classifiers, themes
from placefeed.plans.learning.forecast import forecast_day
from placefeed.sources.files import read_table
from placefeed.storage import read_stored
from tests.comparing import assert_rows, collect_sorted_rows, select
from tests.samples import timestamp_at, create_df, post

SENTIMENT_GROUND_TRUTH_SQL = """
    SELECT id, received_at, sentiment, coalesce(text, '')
    FROM posts LEFT JOIN sentiment_labels
        ON post_id = id AND sentiment IN ('negative', 'neutral', 'positive')
"""
COUNTRY_GROUND_TRUTH_SQL = """
    SELECT id, received_at, known.country_code, [coalesce(text, ''), coalesce(lang, '')]
    FROM posts LEFT JOIN country_boxes AS known ON known.country_code = posts.country_code
"""


@pytest.mark.parametrize(
    ("name", "truth", "margin"),
    [
        ("sentiment_classifier", SENTIMENT_GROUND_TRUTH_SQL, 0.10),
        ("country_from_text", COUNTRY_GROUND_TRUTH_SQL, 0.05),
    ],
    ids=["sentiment", "country"],
)
def test_classifiers_beat_majority_class_baseline(
    spark, data_dir, job, name, truth, margin
):
    label_counts = Counter()
    correct = 0
    predictions_by_input = defaultdict(set)
    for (post_id, role, *prediction), (
        expected_id,
        received_at,
        label,
        model_input,
    ) in zip(
        collect_sorted_rows(QUERIES[name](spark, data_dir, job)),
        select(data_dir, truth),
        strict=True,
    ):
        split = "train" if received_at < classifiers.TEST_FROM else "test"
        assert (post_id, role) == (expected_id, split if label else "unlabelled")
        assert 0 < prediction[1] <= 1
        predictions_by_input[model_input].add(tuple(prediction))
        if role == "test":
            label_counts[label] += 1
            correct += prediction[0] == label

    accuracy = correct / label_counts.total()
    baseline = max(label_counts.values()) / label_counts.total()
    assert accuracy >= baseline + margin
    assert all(len(predictions) == 1 for predictions in predictions_by_input.values())
    metrics_df = read_stored(spark, job.path("evaluation")).drop("model_path")
    assert_rows(metrics_df, [(label_counts.total(), accuracy, baseline)])


def create_examples_df(spark, *rows):
    schema = "id long, received_at timestamp, label string, terms array<string>"
    return create_df(spark, schema, [(n, *row) for n, row in enumerate(rows)])


def test_held_out_labels_do_not_leak_into_saved_model(spark, job):
    train_rows = [
        (timestamp_at(), "up", ["good"]),
        (timestamp_at(), "down", ["bad"]),
    ] * 10
    conflicting_test_rows = [
        (timestamp_at(days=20), "down", ["good"]),
        (timestamp_at(days=20), "other", ["bad"]),
    ] * 50
    classifiers.train_and_predict(
        create_examples_df(spark, *train_rows, *conflicting_test_rows), job
    )
    saved_model = TextClassifier.load(
        read_stored(spark, job.path("evaluation")).first().model_path
    )
    unseen_df = create_df(
        spark, "id long, terms array<string>", [(1, ["good", "new"]), (2, ["bad"])]
    )
    assert_rows(
        saved_model.predict(unseen_df).select("id", "predicted"),
        [(1, "up"), (2, "down")],
    )


def test_single_occurrence_term_affects_prediction(spark):
    train_rows = [
        (timestamp_at(), "up", ["good"]),
        (timestamp_at(), "down", ["bad"]),
    ] * 3 + [(timestamp_at(), "down", ["rare"])]
    terms_df = create_df(spark, "terms array<string>", [([],), (["rare"],)])
    without_term, with_term = (
        TextClassifier.fit(create_examples_df(spark, *train_rows))
        .predict(terms_df)
        .collect()
    )
    assert (
        with_term.predicted == "down" and with_term.confidence > without_term.confidence
    )


@pytest.mark.parametrize("classes", ["a", "ab", "abcde"])
def test_predict_matches_model_transform(spark, classes):
    rng = Random(3)
    documents = [[f"word{rng.randrange(80)}" for _ in range(n % 9)] for n in range(200)]
    examples_df = create_examples_df(
        spark, *((timestamp_at(), rng.choice(classes), terms) for terms in documents)
    )
    classifier = TextClassifier.fit(examples_df.filter("id < 40"))
    expected = [
        (row.id, row.predicted, round(float(max(row.probability)), 6))
        for row in classifier.model.transform(examples_df).collect()
    ]
    assert_rows(
        classifier.predict(examples_df).select("id", "predicted", "confidence"),
        expected,
    )


def test_large_vocabulary_does_not_slow_down_scoring(spark):
    def generate_examples(count):
        columns = "string(id % 3) AS label", "array(string(id), string(-id)) AS terms"
        return spark.range(count, numPartitions=1).selectExpr(*columns)

    def measure_scoring_seconds(classifier):
        writer = (
            classifier.predict(generate_examples(100_000))
            .write.format("noop")
            .mode("append")
        )
        return min(repeat(writer.save, number=1, repeat=3))

    small_vocab_seconds, large_vocab_seconds = (
        measure_scoring_seconds(TextClassifier.fit(generate_examples(n)))
        for n in (30, 40_000)
    )
    assert large_vocab_seconds < 5 * small_vocab_seconds


def test_predictions_are_null_until_one_training_example_exists(spark, job):
    non_train_rows = [
        (timestamp_at(days=20), "down", ["a"]),
        (timestamp_at(), None, []),
    ]
    assert_rows(
        classifiers.train_and_predict(create_examples_df(spark, *non_train_rows), job),
        [(0, "test", None, None), (1, "unlabelled", None, None)],
    )
    predictions_df = classifiers.train_and_predict(
        create_examples_df(spark, *non_train_rows, (timestamp_at(), "up", [])), job
    )
    assert_rows(predictions_df.select("predicted", "confidence"), [("up", 1.0)] * 3)


def test_activity_centres_converge_with_low_squared_error(spark, tables):
    points = np.array(select(tables, "SELECT lon, lat FROM posts WHERE in_home_box"))
    rows = collect_sorted_rows(QUERIES["activity_centres"](spark, tables))
    centroids = [row[1:3] for row in rows]
    squared_distances = ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    assert len(rows) == min(12, len(np.unique(points, axis=0)))
    assert centroids == sorted(set(centroids))
    for index, (cluster_id, *centroid, post_count, squared_error) in enumerate(rows):
        in_cluster = squared_distances.argmin(axis=1) == index
        assert (cluster_id, post_count) == (index + 1, in_cluster.sum())
        assert squared_error == pytest.approx(
            squared_distances[in_cluster, index].sum()
        )
        assert np.linalg.norm(points[in_cluster].mean(axis=0) - centroid) <= 0.02
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.12 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_refine_centres_relocates_empty_cluster(spark):
    points_df = create_df(
        spark, "lon double, lat double, posts long", [(0, 0, 3), (1, 0, 1), (9, 0, 1)]
    )
    centroids = centres.refine_centres(
        points_df, [(2.0, 0.0), (50.0, 50.0)], k=2, tolerance=0.01
    )
    assert centroids == [(0.25, 0.0), (9.0, 0.0)]


def test_forecast_beats_hourly_mean_baseline(spark, data_root):
    tables = str(data_root / "sf0.1")
    forecast_start = timestamp_at(days=13)
    posts = select(tables, "SELECT country_code, hour_start FROM posts")
    hourly_counts = Counter(key for key in posts if None not in key)
    history_counts = Counter(
        code for code, hour in hourly_counts.elements() if hour < forecast_start
    )
    history_hours = (
        forecast_start - min(hour for _, hour in hourly_counts)
    ).total_seconds() / 3600

    rows = collect_sorted_rows(QUERIES["volume_forecast"](spark, tables))
    expected_keys = [
        (code, timestamp_at(days=13, hours=hour))
        for code in sorted(history_counts)
        for hour in range(24)
    ]
    assert [row[:3] for row in rows] == [
        (*key, hourly_counts[key]) for key in expected_keys
    ]
    total_abs_error = sum(abs(actual - forecast) for _, _, actual, forecast in rows)
    assert total_abs_error <= 0.8 * sum(
        abs(actual - history_counts[code] / history_hours)
        for code, _, actual, _ in rows
    )


def test_forecast_follows_daily_seasonality_without_lookahead(spark):
    history_times = [
        timestamp_at(days=day, hours=9) for day in range(5) for _ in range(4)
    ]
    future_times = [timestamp_at(days=5, hours=3)] * 30 + [timestamp_at(days=6)] * 30
    posts = [post(n, time) for n, time in enumerate(history_times + future_times)]
    edge_cases = [
        post(-1, timestamp_at(days=5), code="NEW"),
        post(-2, code=None),
        post(-3, created_at=""),
        posts[0],
    ]
    forecast_df = forecast_day(
        create_df(spark, "post_archive", posts + edge_cases),
        timestamp_at(days=5).date(),
    )
    assert_rows(
        forecast_df,
        [
            (
                "UA",
                timestamp_at(days=5, hours=hour),
                30 * (hour == 3),
                4.0 * (hour == 9),
            )
            for hour in range(24)
        ],
    )


def test_recovers_synthetic_themes_across_languages(spark):
    rng, subjects, posts = Random(5), "abcdefghij", []
    for n in range(3000):
        lang, subject = rng.choice(["en", "uk"]), subjects[n % len(subjects)]
        words = [f"{lang}{k}" for k in rng.sample(range(40), 4)]
        words += [f"{subject}_{lang}{k}" for k in rng.sample(range(5), 2)] + [
            f"#{subject}_tag"
        ]
        posts.append(
            post(n, text=" ".join(words), lang=rng.choice([lang] * 4 + [None]))
        )
    edge_cases = [
        post(-1, text=None),
        post(-2, text="@a_tag http://a_tag"),
        post(-3, created_at=""),
    ]
    words = themes.tokenize_posts(
        create_df(spark, "post_archive", [*posts, posts[0], *edge_cases])
    )

    shares = collect_sorted_rows(
        themes.compute_theme_shares(words, themes.learn_themes(words))
    )
    assert [(theme, posts) for _, theme, _, posts, _ in shares] == [
        (None, 2),
        *((f"{subject}_tag", 300) for subject in subjects),
    ]
    assert sum(share for *_, share in shares) == pytest.approx(1)
    for _, theme, keywords, _, _ in shares[1:]:
        assert {word[0] for word in keywords.split(",")} == {theme[0]}


def test_themes_are_stable_when_all_posts_are_replicated(spark, data_dir, tmp_path):
    archive_df = read_table(spark, data_dir, "post_archive")
    replicated_df = archive_df.selectExpr(
        "explode(sequence(10 * id, 10 * id + 9)) AS id", "* EXCEPT (id)"
    )
    replicated_df.write.parquet(str(tmp_path / "post_archive.parquet"))
    baseline_rows = collect_sorted_rows(QUERIES["post_themes"](spark, data_dir))
    assert len({theme for _, theme, *_ in baseline_rows}) > 10
    expected = [
        (*theme_fields, 10 * post_count, share)
        for *theme_fields, post_count, share in baseline_rows
    ]
    assert_rows(QUERIES["post_themes"](spark, str(tmp_path)), expected)
