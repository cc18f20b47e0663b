"""Publish one country's flattened posts to a results topic for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, struct, to_json
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from placefeed import defaults
from placefeed.functions.common import all_not_null
from placefeed.job import Job
from placefeed.operators.flattening import FLAT_PATHS, flatten_posts
from placefeed.operators.parsing import parse_country_payloads
from placefeed.schema import FLOAT, LONG, STRING, struct_type
from placefeed.sources.topics import FolderTopic, Topic, stored_topic
from placefeed.streaming.runner import publish

RESULT_MESSAGE_SCHEMA = struct_type(
    id=LONG,
    event_time=STRING,
    screen_name=STRING,
    text=STRING,
    hashtags=ArrayType(struct_type(text=STRING)),
    coordinates=ArrayType(FLOAT),
    country=STRING,
    country_code=STRING,
    location=STRING,
)


def republish_flat(
    records: DataFrame,
    results_topic: Topic,
    job: Job,
    country: str = defaults.HOME_COUNTRY,
) -> StreamingQuery:
    """Publish a country's posts as JSON with every `RESULT_MESSAGE_SCHEMA` field, even if null."""
    posts = parse_country_payloads(records, country, FLAT_PATHS).filter(
        all_not_null("id")
    )
    metadata_cols = ["partition_no", "msg_offset", "msg_time"]
    message = to_json(
        struct(*RESULT_MESSAGE_SCHEMA.fieldNames()), {"ignoreNullFields": "false"}
    )
    messages = flatten_posts(posts, "id", *metadata_cols).select(
        message.alias("payload"), *metadata_cols
    )
    return publish(messages, results_topic, job)


def decode_results(records: DataFrame) -> DataFrame:
    """Parse results topic records into columns, keeping the raw JSON as `message`."""
    messages = records.select(col("msg_value").cast("string").alias("message"))
    return messages.select(
        inline(array(from_json("message", RESULT_MESSAGE_SCHEMA))), "message"
    )


def publish_results(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Publish the home country's posts as flat JSON and read the messages back."""
    job = job or Job.new(spark)
    records = stored_topic(data_dir).stream(spark)
    results_topic = FolderTopic(job.path("topic"), defaults.RESULTS_TOPIC)
    republish_flat(records, results_topic, job).awaitTermination()
    return decode_results(results_topic.read(spark))
