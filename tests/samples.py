"""Helpers for building small test inputs. All posts, accounts and places are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placefeed.schema import TABLES

BASE_TIMESTAMP = datetime(2024, 3, 4, tzinfo=UTC)


def timestamp_at(**timedelta_kwargs: float) -> datetime:
    """Return `BASE_TIMESTAMP` (a Monday) offset by the given `timedelta` keyword arguments."""
    return BASE_TIMESTAMP + timedelta(**timedelta_kwargs)


def format_feed_timestamp(timestamp: datetime) -> str:
    return timestamp.strftime("%a %b %d %H:%M:%S %z %Y")


def post(
    post_id: Any,
    time: datetime = BASE_TIMESTAMP,
    author: int | None = 1,
    code: str | None = "UA",
    point: Sequence[float | None] | None = None,
    tags: Iterable[str | None] | None = (),
    mentions: Iterable[str | None] = (),
    links: Iterable[str | None] = (),
    location: str | None = None,
    **overrides: Any,
) -> dict[str, Any]:
    """Build a row for the post archive."""
    profile = {"id": author, "screen_name": f"user{author}", "location": location}
    return {
        "id": post_id,
        "author_id": author,
        "received_at": time,
        "created_at": format_feed_timestamp(time),
        "text": f"post {post_id}",
        "author": None if author is None else profile,
        "coordinates": None if point is None else {"coordinates": list(point)},
        "place": {"country": "Someland", "country_code": code, "full_name": "Sometown"},
        "entities": {
            "hashtags": None if tags is None else [{"text": tag} for tag in tags],
            "user_mentions": [{"screen_name": name} for name in mentions],
            "urls": [{"expanded_url": link} for link in links],
        },
    } | overrides


def make_payload(archived_post: dict[str, Any], **json_options: Any) -> str:
    """Serialize an archived post as a JSON feed payload."""
    fields = {
        "user" if name == "author" else name: value
        for name, value in archived_post.items()
    }
    del fields["author_id"], fields["received_at"]
    return json.dumps(fields, **json_options)


def topic_record(
    offset: int,
    value: str | bytes | None,
    sent: datetime = BASE_TIMESTAMP,
    partition: int = 0,
    topic: str = "tweets",
) -> dict[str, Any]:
    return {
        "msg_value": value.encode() if isinstance(value, str) else value,
        "topic": topic,
        "partition_no": partition,
        "msg_offset": offset,
        "msg_time": sent,
        "msg_time_type": 0,
    }


def make_feed_line(
    line_id: int, payload: str | None, received_at: datetime = BASE_TIMESTAMP
) -> dict[str, Any]:
    return {"line_id": line_id, "received_at": received_at, "payload": payload}


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from rows. `schema` is a table name, a DDL string or a `StructType`."""
    if isinstance(schema, str):
        schema = TABLES.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def append_parquet_file(
    folder: Path | str, table_name: str, rows: Iterable[dict]
) -> None:
    """Append one Parquet part file to a table in the data directory."""
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(_to_arrow_table(TABLES[table_name], rows), table_dir / file_name)


def write_tables(folder: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write the given rows to a data directory and return its path. Unspecified tables are empty."""
    for table_name in TABLES:
        append_parquet_file(folder, table_name, rows_by_table.get(table_name, ()))
    return str(folder)


def _to_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
