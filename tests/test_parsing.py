"""Test payload parsing. The malformed payloads are synthetic."""

import json
from itertools import starmap

import pytest
from pyspark.sql.types import ArrayType, StructType

from placefeed.operators.parsing import (
    parse_country_payloads,
    parse_delimited,
    parse_posts,
    reject_reason,
)
from placefeed.schema import BOOLEAN, FLOAT, LONG, PAYLOAD, POST, prune_schema
from tests.comparing import assert_rows
from tests.samples import create_df, make_payload, post, topic_record


def parse_payloads(spark, *payloads, paths=None):
    return parse_posts(
        create_df(spark, "n int, payload string", enumerate(payloads)), "payload", paths
    )


def make_non_null_value(data_type, leaf_values):
    """Build a value of `data_type` with no nulls, appending each leaf value to `leaf_values`."""
    if isinstance(data_type, StructType):
        return {
            field.name: make_non_null_value(field.dataType, leaf_values)
            for field in data_type
        }
    if isinstance(data_type, ArrayType):
        return [make_non_null_value(data_type.elementType, leaf_values)]
    value_by_type = {LONG: 2**62 + len(leaf_values), BOOLEAN: True, FLOAT: 30.5}
    leaf_values.append(value_by_type.get(data_type, f"ї{len(leaf_values)}"))
    return leaf_values[-1]


def test_parses_all_schema_fields(spark):
    leaf_values = []
    payload = make_non_null_value(PAYLOAD, leaf_values)
    parsed = (
        parse_payloads(spark, json.dumps(payload))
        .select(*POST.names)
        .first()
        .asDict(recursive=True)
    )
    assert (len(payload), len(leaf_values)) == (27, 57)
    assert list(parsed.values()) == list(payload.values())


def test_truncated_payloads_are_unreadable(spark):
    payload = make_payload(
        post(1, point=[30.5, 50.5], tags=["a", None], truncated=True)
    )
    parsed_df = parse_payloads(
        spark, *(payload[:length] for length in range(len(payload)))
    )
    assert_rows(
        parsed_df.select("readable", "id", "text").distinct(), [(False, None, None)]
    )


@pytest.mark.parametrize("wrong", ['"12"', "1.5", "true", "[1]", '{"a": 1}', "9" * 20])
def test_numeric_type_mismatch_nulls_only_affected_fields(spark, wrong):
    payload = f'{{"id": {wrong}, "user": {{"id": {wrong}, "name": "n"}}, "lang": "uk"}}'
    parsed_df = parse_payloads(spark, payload).select(
        "readable", "id", "author.id", "author.name", "lang"
    )
    assert tuple(parsed_df.first()) == (True, None, None, "n", "uk")


def test_reject_reason_returns_first_matching_reason(spark):
    valid_payload = make_payload(post(1))
    expected_reasons = {
        None: "empty",
        "": "empty",
        " \t\r\n": "empty",
        "null": "malformed",
        "12": "malformed",
        f"[{valid_payload}]": "malformed",
        valid_payload.replace('"Sometown"', '"Sometown",'): "malformed",
        valid_payload.replace("post 1", "line\nbreak"): "malformed",
        "{}": "not_a_post",
        '{"ID": 1}': "not_a_post",
        make_payload(post("1")): "not_a_post",
        '{"id": 1}': "bad_time",
        f"\n {valid_payload} ": None,
        make_payload(post(1, favorited="no")): None,
    }
    reasons_df = parse_payloads(spark, *expected_reasons).select(
        "payload", reject_reason("payload")
    )
    assert_rows(reasons_df, expected_reasons.items())


def test_country_filter_matches_unicode_escaped_codes(spark):
    escaped = "".join(rf"\u{ord(letter):04X}" for letter in "PL")
    codes = ["PL", escaped, "P" + escaped[6:], "pl", "PL "]
    payloads = [
        make_payload(post(n, location="PL")).replace("UA", code)
        for n, code in enumerate(codes)
    ]
    records_df = create_df(
        spark, "topic_records", starmap(topic_record, enumerate(payloads))
    )
    assert_rows(
        parse_country_payloads(records_df, "PL", ["id"]).select("id"),
        [(0,), (1,), (2,)],
    )


def test_prune_schema_keeps_only_requested_paths():
    schema = prune_schema(
        PAYLOAD, ["id", "user.name", "coordinates.type", "user.id", "coordinates"]
    )
    assert schema.simpleString() == (
        "struct<id:bigint,user:struct<name:string,id:bigint>,"
        "coordinates:struct<coordinates:array<float>,type:string>>"
    )


@pytest.mark.parametrize("separator", [",", "|", ".", "\t", "::"])
def test_parse_delimited_extracts_fields_by_position(spark, separator):
    lines = [
        separator.join(fields) for fields in (["a", "", '"c', 'd"', "e"], ["a"])
    ] + [None]
    lines_df = create_df(spark, "line string", zip(lines))
    fields = parse_delimited(
        lines_df, "line", {"second": 1, "third": 2}, separator
    ).drop("line")
    assert_rows(fields, [("", '"c'), (None, None), (None, None)])
