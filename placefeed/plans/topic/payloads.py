"""Payload audits: message types, delivery counts and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    is_variant_null,
    lit,
    md5,
    posexplode,
    schema_of_variant,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    unix_millis,
    when,
)
from pyspark.sql.types import StructType

from placefeed.functions.common import with_optimizer_barrier, all_not_null
from placefeed.functions.times import seconds_between, utc_day, utc_hour
from placefeed.operators.flattening import FLAT_PATHS, to_serving_rows
from placefeed.operators.parsing import is_blank, parse_json, parse_posts
from placefeed.schema import (
    LONG,
    NOTICE,
    PAYLOAD,
    SERVING_BY_TIME,
    fields_of,
    struct_type,
)
from placefeed.sources.files import read_table
from placefeed.sources.topics import stored_topic

_STRUCT_FIELDS = {
    name: dtype
    for name, dtype in fields_of(PAYLOAD).items()
    if isinstance(dtype, StructType)
}
DECLARED_PATHS = [
    *PAYLOAD.fieldNames(),
    *(
        f"{name}.{child}"
        for name, dtype in _STRUCT_FIELDS.items()
        for child in dtype.fieldNames()
    ),
]


def count_json_paths(records: DataFrame) -> DataFrame:
    """Count each JSON key in post payloads and report when it was first and last seen.

    Covers top-level keys and the direct children of declared structs. Payloads are parsed without
    a schema to expose the fields that the declared schema drops.
    """
    document = with_optimizer_barrier(try_parse_json(col("msg_value").cast("string")))
    posts = records.select("msg_time", document.alias("document")).filter(
        schema_of_variant(try_variant_get("document", "$.id", "variant")) == "BIGINT"
    )
    prefixes = {"$": ""} | {f"$.{name}": f"{name}." for name in _STRUCT_FIELDS}
    objects = (
        try_variant_get("document", path, "map<string,variant>") for path in prefixes
    )
    object_rows = posts.select(
        "msg_time", posexplode(array(*objects)).alias("object_no", "object")
    )
    path = concat(get(lit(list(prefixes.values())), "object_no"), "key")
    return (
        object_rows.select("msg_time", "object_no", explode("object"))
        .withColumn("path", path)
        .groupBy("path")
        .agg(
            col("path").isin(DECLARED_PATHS).alias("declared"),
            count("*").alias("records"),
            count_if(~is_variant_null("value")).alias("filled"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )


def trace_deliveries(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Return the topic delivery count and first-delivery latency for each landed post."""
    landed = parse_posts(lines, "payload", ["id"]).select("id", "received_at")
    published = parse_posts(records, "msg_value", ["id"]).select("id", "msg_time")
    events = landed.unionByName(published, allowMissingColumns=True).filter(
        all_not_null("id")
    )
    deliveries = count("msg_time")
    posts = events.groupBy("id").agg(
        count("received_at").alias("landed"),
        deliveries.alias("published"),
        when(deliveries == 0, "lost")
        .when(deliveries == 1, "once")
        .otherwise("repeated")
        .alias("status"),
        (unix_millis(F.min("msg_time")) - unix_millis(F.min("received_at"))).alias(
            "delay_ms"
        ),
    )
    return posts.filter(col("landed") > 0)


def count_line_kinds(lines: DataFrame) -> DataFrame:
    """Return line counts by type and the maximum rate limit notice value per UTC arrival hour."""
    conditions = {
        "blank": is_blank("payload"),
        "malformed": ~col("readable"),
        "posts": all_not_null("id"),
        "deletions": all_not_null("delete.status.id"),
        "rate_notices": all_not_null("limit.track"),
        "other": lit(True),
    }
    line_type = coalesce(
        *(when(condition, name) for name, condition in conditions.items())
    )
    return (
        parse_json(lines, "payload", struct_type(id=LONG, **fields_of(NOTICE)))
        .withColumn("kind", line_type)
        .groupBy(utc_hour("received_at").alias("hour_start"))
        .agg(
            count("*").alias("lines"),
            *(count_if(col("kind") == name).alias(name) for name in conditions),
            F.max("limit.track").alias("most_withheld"),
        )
    )


def measure_redeliveries(records: DataFrame) -> DataFrame:
    """Count redelivered and changed posts, with the maximum delay, by UTC day of first delivery.

    A post counts as changed if its deliveries differ in any serving table column.
    """
    posts = parse_posts(records, "msg_value", FLAT_PATHS).filter(all_not_null("id"))
    content_hash = md5(to_json(struct(*SERVING_BY_TIME.columns)))
    deliveries = to_serving_rows(posts, "id", "msg_time").withColumn(
        "content", content_hash
    )
    per_post = deliveries.groupBy("id").agg(
        utc_day(F.min("msg_time")).alias("day"),
        (count("*") > 1).alias("resent"),
        (F.min("content") != F.max("content")).alias("changed"),
        seconds_between(F.min("msg_time"), F.max("msg_time")).alias("seconds"),
    )
    return per_post.groupBy("day").agg(
        count("*").alias("posts"),
        count_if("resent").alias("resent"),
        count_if("changed").alias("changed"),
        F.max("seconds").alias("longest_seconds"),
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's posts, notices, keep-alives and malformed lines per hour."""
    return count_line_kinds(read_table(spark, data_dir, "feed_lines"))


def resend_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivery delays on the topic to help size the deduplication window."""
    return measure_redeliveries(stored_topic(data_dir).read(spark))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys observed in payloads and whether the declared schema includes them."""
    return count_json_paths(stored_topic(data_dir).read(spark))


def feed_topic_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed post was lost, delivered once or duplicated on the topic."""
    lines = read_table(spark, data_dir, "feed_lines")
    return trace_deliveries(lines, stored_topic(data_dir).read(spark))
