"""Tests for Kafka connector options and record schemas that run without a broker."""

from pyspark.sql.functions import lit

from placefeed.sources.topics import KafkaTopic, from_kafka, stored_topic, to_kafka
from tests.comparing import assert_rows
from tests.samples import timestamp_at, create_df

TOPIC = KafkaTopic(
    "broker.example:9092", "posts", "readers", "latest", 500, {"client.id": "me"}
)


def to_kafka_source_rows(messages_df):
    """Return the rows that the Kafka source would yield for the given produced messages."""
    metadata = {
        "topic": "posts",
        "partition": 3,
        "timestamp": timestamp_at(),
        "timestampType": 0,
    }
    metadata_columns = {name: lit(value) for name, value in metadata.items()}
    typed_columns = {"key": lit(None).cast("binary"), "offset": lit(40).cast("long")}
    return messages_df.withColumns(metadata_columns | typed_columns)


def test_stream_options_include_all_settings():
    assert TOPIC.stream_options(tasks=64) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.client.id": "me",
        "subscribe": "posts",
        "groupIdPrefix": "readers",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
        "minPartitions": "64",
        "includeHeaders": "true",
        "failOnDataLoss": "true",
    }


def test_stream_options_set_starting_offsets_per_partition():
    options = TOPIC.stream_options(1, starts={0: 17, 1: -2})
    assert options["startingOffsets"] == '{"posts": {"0": 17, "1": -2}}'


def test_read_options_set_starting_timestamp_when_given():
    assert (
        TOPIC.read_options(1, since=timestamp_at())["startingTimestamp"]
        == "1709510400000"
    )
    assert not {"startingTimestamp", "startingOffsets"} & TOPIC.read_options(1).keys()


def test_write_options_require_acks_from_all_replicas():
    assert (
        TOPIC.write_options().items() >= {"topic": "posts", "kafka.acks": "all"}.items()
    )


def test_kafka_round_trip_matches_folder_topic_schema(spark, empty_dir):
    messages_df = to_kafka(
        create_df(spark, "payload string, msg_offset long", [("ї", 7)])
    )
    records_df = from_kafka(to_kafka_source_rows(messages_df))
    assert records_df.dtypes == stored_topic(empty_dir).read(spark).dtypes
    assert_rows(
        records_df,
        [(None, "ї".encode(), "posts", 3, 40, timestamp_at(), 0, 7, timestamp_at())],
    )


def test_origin_offset_defaults_to_kafka_offset_without_headers(spark):
    schema = "value binary, headers array<struct<key:string,value:binary>>"
    messages_df = create_df(spark, schema, [(b"", None)])
    assert from_kafka(to_kafka_source_rows(messages_df)).first().origin_offset == 40
