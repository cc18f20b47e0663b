"""Schemas for payloads, stored tables and serving tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
FLOAT = FloatType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct_type(**fields: DataType) -> StructType:
    """Build a struct type with the given nullable fields, in order."""
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


def fields_of(schema: StructType) -> dict[str, DataType]:
    """Map a struct's field names to their data types, in the form `struct_type` accepts."""
    return {struct_field.name: struct_field.dataType for struct_field in schema}


# Field names and types of a post, as they appear in the feed's JSON payloads.
USER = struct_type(
    id=LONG,
    id_str=STRING,
    name=STRING,
    screen_name=STRING,
    location=STRING,
    url=STRING,
    description=STRING,
    protected=BOOLEAN,
    verified=BOOLEAN,
    followers_count=LONG,
    friends_count=LONG,
    listed_count=LONG,
    favourites_count=LONG,
    statuses_count=LONG,
    created_at=STRING,
    profile_banner_url=STRING,
    profile_image_url_https=STRING,
    default_profile=BOOLEAN,
    default_profile_image=BOOLEAN,
    withheld_in_countries=ArrayType(STRING),
    withheld_scope=STRING,
    geo_enabled=BOOLEAN,
)
PLACE = struct_type(
    country=STRING, country_code=STRING, full_name=STRING, place_type=STRING, url=STRING
)
ENTITIES = struct_type(
    user_mentions=ArrayType(struct_type(screen_name=STRING)),
    hashtags=ArrayType(struct_type(text=STRING)),
    media=ArrayType(struct_type(expanded_url=STRING)),
    urls=ArrayType(struct_type(expanded_url=STRING)),
    symbols=ArrayType(struct_type(text=STRING)),
)
PAYLOAD = struct_type(
    created_at=STRING,
    id=LONG,
    id_str=STRING,
    text=STRING,
    source=STRING,
    truncated=BOOLEAN,
    in_reply_to_status_id=LONG,
    in_reply_to_status_id_str=STRING,
    in_reply_to_user_id=LONG,
    in_reply_to_user_id_str=STRING,
    in_reply_to_screen_name=STRING,
    user=USER,
    coordinates=struct_type(coordinates=ArrayType(FLOAT), type=STRING),
    place=PLACE,
    quoted_status_id=LONG,
    quoted_status_id_str=STRING,
    is_quote_status=BOOLEAN,
    quote_count=LONG,
    reply_count=LONG,
    retweet_count=LONG,
    favorite_count=LONG,
    entities=ENTITIES,
    favorited=BOOLEAN,
    retweeted=BOOLEAN,
    possibly_sensitive=BOOLEAN,
    filter_level=STRING,
    lang=STRING,
)
# The feed's control messages: deletion notices and rate limit notices.
NOTICE = struct_type(
    delete=struct_type(status=struct_type(id=LONG)), limit=struct_type(track=LONG)
)


def post_column(payload_field: str) -> str:
    """Return the column name for a payload field. `user` is an SQL keyword and maps to `author`."""
    return "author" if payload_field == "user" else payload_field


def prune_schema(schema: StructType, paths: Iterable[str]) -> StructType:
    """Prune `schema` to the given dotted `paths`, such as `id` or `user.location`."""
    subpaths_by_field: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition(".")
        subpaths_by_field.setdefault(name, []).append(subpath)
    types = fields_of(schema)
    return struct_type(
        **{
            name: types[name] if "" in subpaths else prune_schema(types[name], subpaths)
            for name, subpaths in subpaths_by_field.items()
        }
    )


@dataclass(frozen=True)
class TableLayout:
    """Schema, primary key, string column widths and partitioning of a keyed table.

    `partition` is an SQL expression over the key that returns a non-null integer. It should
    colocate keys that are written at about the same time.
    """

    schema: StructType
    key: tuple[str, ...]
    widths: Mapping[str, int] = field(default_factory=dict)
    partition: str = "0"

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def by_day(column: str) -> str:
    """Return a `TableLayout.partition` expression for the UTC day of a timestamp column."""
    return f"floor(unix_seconds({column}) / 86400)"


def by_hash(column: str, num_partitions: int = 16) -> str:
    """Return a hash-based `TableLayout.partition` expression for keys that are not time-ordered."""
    return f"pmod(xxhash64({column}), {num_partitions})"


# The high bits of a post id are a millisecond timestamp, so each partition spans about 19 hours.
BY_POST_ID = "shiftright(id, 48)"

# Widths of the serving table's string columns, in code points and in table order.
SERVING_WIDTHS = {
    "screen_name": 50,
    "text": 200,
    "hashtags": 50,
    "coordinates": 50,
    "country": 50,
    "country_code": 50,
    "location": 50,
}
_SERVING_FIELDS = {"event_time": TIMESTAMP, **dict.fromkeys(SERVING_WIDTHS, STRING)}
SERVING_BY_TIME = TableLayout(
    struct_type(**_SERVING_FIELDS),
    ("event_time",),
    SERVING_WIDTHS,
    by_day("event_time"),
)
SERVING_BY_ID = TableLayout(
    struct_type(id=LONG, **_SERVING_FIELDS), ("id",), SERVING_WIDTHS, BY_POST_ID
)

POST = struct_type(
    **{post_column(name): dtype for name, dtype in fields_of(PAYLOAD).items()}
)

TABLES = {
    "feed_lines": struct_type(line_id=LONG, received_at=TIMESTAMP, payload=STRING),
    "delimited_lines": struct_type(line_id=LONG, line=STRING),
    "topic_records": struct_type(
        msg_key=BINARY,
        msg_value=BINARY,
        topic=STRING,
        partition_no=INT,
        msg_offset=LONG,
        msg_time=TIMESTAMP,
        msg_time_type=INT,
    ),
    "offset_commits": struct_type(
        group_name=STRING,
        topic=STRING,
        partition_no=INT,
        next_offset=LONG,
        committed_at=TIMESTAMP,
    ),
    "post_archive": struct_type(
        **{"id": LONG, "author_id": LONG, "received_at": TIMESTAMP, **fields_of(POST)}
    ),
    "serving_by_time": SERVING_BY_TIME.schema,
    "serving_by_id": SERVING_BY_ID.schema,
    "sentiment_labels": struct_type(post_id=LONG, sentiment=STRING),
    "sentiment_lexicon": struct_type(entry_id=LONG, term=STRING, weight=INT),
    "track_rules": struct_type(rule_id=LONG, terms=STRING),
    "country_boxes": struct_type(
        country_code=STRING,
        country=STRING,
        west=DOUBLE,
        south=DOUBLE,
        east=DOUBLE,
        north=DOUBLE,
        outline=ArrayType(struct_type(lon=DOUBLE, lat=DOUBLE)),
    ),
    "gazetteer": struct_type(
        town_id=LONG,
        town=STRING,
        other_names=ArrayType(STRING),
        country_code=STRING,
        lon=DOUBLE,
        lat=DOUBLE,
        population=LONG,
    ),
}
