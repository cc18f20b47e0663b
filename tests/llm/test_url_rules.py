"""Tests for URL filtering by host and path rules."""

import random

import pytest

from placefeed.llm import frames
from placefeed.llm.plain_sql import URL_VERDICTS
from placefeed.llm.queries import URL_RULES, url_verdicts
from placefeed.llm.url_rules import apply_url_rules, create_rule_table
from tests.comparing import assert_matches_statement, assert_rows
from tests.llm.corpus import (
    create_df,
    preserves_colliding_columns,
    add_colliding_columns,
)

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "verdict string, host string, path string"


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_statement(url_verdicts(spark, data_dir), data_dir, URL_VERDICTS)


def test_handles_edge_case_urls(spark):
    deep_host = "a." * 5000 + "example.com"
    deep_path = "/de" * 5000
    cases = [
        (None, "", "", None, "allow"),
        ("example.net/x", "", "", None, "allow"),
        ("http://Example.NET", "example.net", "", None, "allow"),
        ("http://Example.NET/EN/?q=/en/", "example.net", "/EN/", "net/", "block"),
        (
            "x://a.example.net/en/#a/b",
            "a.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://É.planet/?u=http://a.net/", "É.planet", "/", None, "allow"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        (
            f"http://{deep_host}{deep_path}",
            deep_host,
            deep_path,
            "example.com/de/",
            "block",
        ),
    ]
    pages_df = add_colliding_columns(
        create_df(spark, PAGES_SCHEMA, [(None, case[0]) for case in cases * 2])
    )
    result_df = apply_url_rules(
        pages_df.selectExpr("*", "1 AS host"), create_rule_table(spark, URL_RULES)
    )
    assert_rows(result_df.select("url", "host", "path", "rule", "verdict"), cases * 2)
    assert preserves_colliding_columns(result_df.collect())


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_colliding_prefixes_and_ties_match_brute_force(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)

    def generate_host_and_path(max_labels, max_path_length):
        host = ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(2, max_labels))
        )
        return (
            host,
            ("/" + "".join(rng.choices("xy/", k=max_path_length)))[
                : rng.randint(0, max_path_length)
            ],
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3, 4))
        for _ in range(200)
    ]
    url_parts = [generate_host_and_path(4, 7) for _ in range(600)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(h + p), len(h), verdict, h + p)
            for verdict, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected.append(
            (page_id, *max(matching_rules, default=(0, 0, "block", None))[2:])
        )
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(i, f"http://{h}{p}") for i, (h, p) in enumerate(url_parts)],
    )
    invalid_rules = [
        (None, "a", "/"),
        ("allow", None, "/"),
        ("allow", "a", None),
        ("maybe", "a", ""),
    ]
    result_df = apply_url_rules(
        pages_df,
        create_df(spark, RULES_SCHEMA, rules + invalid_rules),
        "block",
        prefix_bytes=1,
    )
    assert_rows(result_df.select("page_id", "verdict", "rule"), expected)


def test_handles_empty_tables(spark):
    pages_df = create_df(spark, PAGES_SCHEMA, [(1, "http://a.net/")])
    assert_rows(
        apply_url_rules(pages_df, create_rule_table(spark, [])).select("verdict"),
        [("allow",)],
    )
    assert (
        apply_url_rules(
            create_df(spark, PAGES_SCHEMA, []), create_rule_table(spark, URL_RULES)
        ).collect()
        == []
    )
