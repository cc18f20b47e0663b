"""Train text classifiers on labelled posts and predict a label for every post.

The train/test split uses a cut-off on receipt time to simulate scoring future posts.
"""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnull,
    lit,
    when,
)

from placefeed.functions.text import tokens
from placefeed.job import Job
from placefeed.operators.posts import select_posts
from placefeed.operators.text_classifier import TextClassifier
from placefeed.sources.files import read_table
from placefeed.storage import store

log = logging.getLogger(__name__)

TEST_FROM = datetime(2024, 3, 15, tzinfo=UTC)


def train_and_predict(
    posts: DataFrame, job: Job, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Train a classifier and return each post's `role`, `predicted` label and `confidence`.

    `posts` must have `id`, `received_at`, `terms` and a nullable `label`. Each run saves its model
    to a new directory under the job's `models` path and scores with the reloaded model. The model
    path, test accuracy and majority-class baseline are written to `evaluation`.

    Duplicate posts are allowed. They are deduplicated after scoring to avoid shuffling text.
    """
    split = (
        when(isnull("label"), "unlabelled")
        .when(col("received_at") < test_from, "train")
        .otherwise("test")
    )
    posts = posts.select("id", split.alias("role"), "label", "terms")
    classifier = TextClassifier.fit(
        posts.filter(col("role") == "train").dropDuplicates(["id"])
    )
    if classifier is None:
        log.warning("no posts to train on, so nothing is predicted")
        return (
            posts.select("id", "role")
            .distinct()
            .withColumns(
                {
                    "predicted": lit(None).cast("string"),
                    "confidence": lit(None).cast("double"),
                }
            )
        )

    model_path = job.path(f"models/{datetime.now(UTC):%Y%m%dT%H%M%S%f}")
    classifier.save(model_path)
    scored = TextClassifier.load(model_path).predict(posts).distinct()
    predictions = store(scored, job.path("predictions"))
    evaluation = evaluate(predictions).withColumn("model_path", lit(model_path))
    log.info(
        "evaluation: %s", store(evaluation, job.path("evaluation")).first().asDict()
    )
    return predictions.drop("label")


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row of test metrics: `test_posts`, `accuracy` and majority-class `baseline`."""
    per_label = (
        predictions.filter(col("role") == "test")
        .groupBy("label")
        .agg(
            count("*").alias("posts"),
            count_if(col("predicted") == col("label")).alias("correct"),
        )
    )
    total = F.sum("posts")
    return per_label.agg(
        coalesce(total, lit(0)).alias("test_posts"),
        (F.sum("correct") / total).alias("accuracy"),
        (F.max("posts") / total).alias("baseline"),
    )


def sentiment_examples(archive: DataFrame, labels: DataFrame) -> DataFrame:
    """Tokenize each post and attach its human label if that is negative, neutral or positive."""
    valid_labels = labels.filter(
        col("sentiment").isin("negative", "neutral", "positive")
    ).select(col("post_id").alias("id"), col("sentiment").alias("label"))
    posts = select_posts(archive, "received_at", "text")
    return posts.join(valid_labels, "id", "left").withColumn("terms", tokens())


def country_examples(archive: DataFrame, countries: DataFrame) -> DataFrame:
    """Build token and language features per post, labelled with its tagged country if known."""
    country_labels = countries.select(
        "country_code", col("country_code").alias("label")
    )
    language = concat(lit("lang="), coalesce("lang", lit(""))).alias("language")
    posts = select_posts(archive, "received_at", "text", language, "country_code")
    terms = array_append(tokens(), col("language"))
    return posts.join(country_labels, "country_code", "left").withColumn("terms", terms)


def sentiment_classifier(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Train a sentiment classifier on labelled posts, save it, and score every post."""
    archive = read_table(spark, data_dir, "post_archive")
    posts = sentiment_examples(archive, read_table(spark, data_dir, "sentiment_labels"))
    return train_and_predict(posts, job or Job.new(spark))


def country_from_text(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Train a country classifier on the text of geotagged posts, save it, and score every post."""
    archive = read_table(spark, data_dir, "post_archive")
    posts = country_examples(archive, read_table(spark, data_dir, "country_boxes"))
    predictions = train_and_predict(posts, job or Job.new(spark))
    return predictions.withColumnRenamed("predicted", "predicted_code")
