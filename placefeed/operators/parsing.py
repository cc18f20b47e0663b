"""Parse raw payloads into typed posts. All functions support batch and streaming DataFrames."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_csv,
    from_json,
    get,
    isnull,
    lit,
    ltrim,
    split,
    try_parse_json,
    when,
)
from pyspark.sql.types import StructType

from placefeed.functions.common import with_optimizer_barrier, all_not_null
from placefeed.functions.times import post_time
from placefeed.operators.selection import in_country
from placefeed.schema import (
    NOTICE,
    PAYLOAD,
    STRING,
    fields_of,
    prune_schema,
    post_column,
    struct_type,
)

_CORRUPT_RECORD_COLUMN = "_flawed_payload"


def parse_json(df: DataFrame, payload_col: str, schema: StructType) -> DataFrame:
    """Parse a string or binary JSON column, adding the fields of `schema` and a `readable` flag.

    A field with a type mismatch is null and the other fields are kept. If the payload is not a
    well-formed JSON object, `readable` is false and all fields are null.
    """
    parse_expr = from_json(
        col(payload_col).cast("string"),
        struct_type(**fields_of(schema), **{_CORRUPT_RECORD_COLUMN: STRING}),
        {
            "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
            "allowSingleQuotes": "false",
        },
    )
    parsed_df = df.withColumn("_parsed", with_optimizer_barrier(parse_expr))

    # Spark flags both type mismatches and syntax errors as corrupt, and keeps the leading fields of
    # some truncated payloads. Only the few flagged records need a strict reparse to tell them apart.
    parsed = col("_parsed")
    corrupt_record = parsed[_CORRUPT_RECORD_COLUMN]
    is_well_formed = (
        corrupt_record.rlike(r"\A\s*\{") & try_parse_json(corrupt_record).isNotNull()
    )
    is_readable = parsed.isNotNull() & (corrupt_record.isNull() | is_well_formed)
    fields = {
        post_column(name): when(is_readable, parsed[name])
        for name in schema.fieldNames()
    }
    return parsed_df.withColumns({**fields, "readable": is_readable}).drop("_parsed")


def parse_posts(
    df: DataFrame, payload_col: str, paths: Iterable[str] | None = None
) -> DataFrame:
    """Apply `parse_json` with the post schema, optionally pruned to the given dotted `paths`."""
    return parse_json(
        df, payload_col, PAYLOAD if paths is None else prune_schema(PAYLOAD, paths)
    )


def may_contain_string(payload_col: str, value: str) -> Column:
    """Cheaply prefilter raw JSON for a key or string equal to `value`, with no false negatives.

    An alphanumeric string appears either literally or with at least one Unicode escape.
    """
    if not (value.isascii() and value.isalnum()):
        return lit(True)
    substrings = {
        f'"{value}"',
        *(rf"\u00{ord(character) // 16}" for character in value),
    }
    text = col(payload_col).cast("string")
    return reduce(or_, (text.contains(substring) for substring in sorted(substrings)))


def parse_country_payloads(
    records: DataFrame, country: str, paths: Iterable[str]
) -> DataFrame:
    """Parse the topic records tagged with `country`, filtering out most others before parsing."""
    candidates = records.filter(may_contain_string("msg_value", country))
    parsed = parse_posts(candidates, "msg_value", [*paths, "place.country_code"])
    return parsed.filter(in_country(country))


def extract_deleted_ids(lines: DataFrame) -> DataFrame:
    """Extract the post `id` from each deletion notice in the feed lines."""
    candidates = lines.filter(may_contain_string("payload", "delete"))
    notices = parse_json(candidates, "payload", NOTICE)
    return notices.select("delete.status.id").filter(all_not_null("id"))


def is_blank(payload_col: str) -> Column:
    """Check whether a payload is null or whitespace-only, like the feed's keep-alive lines."""
    text = col(payload_col).cast("string")
    return text.isNull() | (ltrim(text, lit(" \t\r\n")) == "")


def reject_reason(
    payload_col: str, id_required: bool = True, time_required: bool = True
) -> Column:
    """Return the first applicable reason to reject a parsed payload, or null if it can be served."""
    parse_error = when(is_blank(payload_col), "empty").otherwise("malformed")
    reason = when(~col("readable"), parse_error)
    if id_required:
        reason = reason.when(isnull("id"), "not_a_post")
    if time_required:
        reason = reason.when(post_time().isNull(), "bad_time")
    return reason


def parse_delimited(
    df: DataFrame,
    line_col: str,
    positions: Mapping[str, int],
    separator: str = ",",
    quote: str | None = None,
) -> DataFrame:
    """Add one column per named position of a delimited line. Out-of-range positions are null.

    Without a `quote`, the line is split at every separator and an empty field is ''. With one, it
    is parsed as CSV: quoted fields may contain separators, and an empty field is null.
    """
    if not separator:
        raise ValueError("the separator is empty")
    num_fields = max(positions.values()) + 1
    if quote is None:
        # The extra element holds the unused remainder of the line.
        parts = split(line_col, re.escape(separator), num_fields + 1)
        fields = {name: get("_pieces", index) for name, index in positions.items()}
    else:
        schema = ", ".join(f"field{index} string" for index in range(num_fields))
        parts = from_csv(
            line_col, schema, {"sep": separator, "quote": quote, "escape": quote}
        )
        fields = {
            name: col(f"_pieces.field{index}") for name, index in positions.items()
        }
    return (
        df.withColumn("_pieces", with_optimizer_barrier(parts))
        .withColumns(fields)
        .drop("_pieces")
    )
