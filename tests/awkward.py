"""Small edge-case tables with many ties, boundary values, nulls, duplicates and malformed records.

All data is synthetic, including the deliberately corrupted payloads.
"""

from __future__ import annotations

import json
import math
from datetime import UTC, datetime, timedelta, timezone
from random import Random
from typing import Any

from placefeed.defaults import DELIMITED_POSITIONS, HOME_BBOX
from tests.samples import (
    timestamp_at,
    make_feed_line,
    format_feed_timestamp,
    make_payload,
    post,
    topic_record,
)

FIRST_ID = 2**53 + 1
NUM_POSTS = 900

BAD_TIMES = [
    None,
    "",
    "2024-03-04T05:00:07Z",
    "Fri Feb 30 05:00:07 +0000 2024",
    "Mon Mar 4 05:00:07 +0000 2024",
    "Mon Mar 04 25:00:07 +0000 2024",
    "Mon Mar 04 05:00:07 +0000 2024\n",
    " Mon Mar 04 05:00:07 +0000 2024",
]
POINTS = [
    *(
        [30 + x / 32, 50 + y / 32]
        for x, y in [(0, 0), (1, 1), (2, 0), (3, -1), (2, -2), (6, 0)]
    ),
    [HOME_BBOX.west, HOME_BBOX.south],
    [HOME_BBOX.east, HOME_BBOX.north],
    [30.0078125, 50.0078125, 120.0],
    [-0.0078125, -0.25],
    [35.0, 48.0],
    [32.5, 46.5],
    [180.0, 10.0],
    [-179.99, 10.0],
    [12.0, 90.0],
    [50.5, 30.5],
    [0.0, 0.0],
]
BAD_POINTS = [None, None, [], [30.0], [None, 50.0], [50.0, 130.0], [180.5, 0.0]]
WORDS = [
    "Good",
    "bad",
    "ДОБРЕ",
    "муки́",
    "ADA!",
    "ada_2",
    "@btc",
    "eth",
    "😀",
    "a\nb",
    '"q"',
]
TAGS = ["news", "News", "Київ", "ETH", "#eth", "ada", "", " pad", "ﬁ", "😀", None]
LINKS = [
    "HTTPS://WWW.One.example:80/a b",
    "http://one.example?x",
    "http://www.www.two.example#y",
    "http://www./",
    "https://",
    "ftp://three.example",
    " http://four.example",
    None,
]
LOCATIONS = [
    "UA",
    "UA",
    "ua",
    "UA ",
    " twin , X",
    "ІНША",
    ",Twin",
    "",
    "x" * 50,
    "😀" * 51,
    None,
]
RULES = [
    "btc,#eth,ada",
    " ADA , ada,,",
    "#",
    "##eth",
    "eth",
    "a b",
    "київ",
    "",
    None,
    "no",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict[str, Any]]]:
    """Generate the rows of every table, deterministically for a given seed."""
    rng = Random(seed)
    posts = [_random_post(rng, FIRST_ID + n) for n in range(NUM_POSTS)]
    posts[0]["coordinates"] = {"coordinates": [math.nan, 50.0]}
    archive = posts + rng.choices(posts, k=60) + [posts[5]] * 200
    rng.shuffle(archive)
    existing_fields = {
        "screen_name": "old",
        "text": "as stored",
        "hashtags": "",
        "country": None,
    }
    return {
        "post_archive": archive,
        "topic_records": _random_topic_records(rng),
        "feed_lines": [
            make_feed_line(n, _random_payload(rng), _random_time(rng))
            for n in range(300)
        ],
        "delimited_lines": [
            {"line_id": n, "line": _random_delimited_line(rng)} for n in range(60)
        ],
        "offset_commits": _random_commits(rng),
        "serving_by_time": [
            {"event_time": timestamp_at(hours=12 * n), **existing_fields}
            for n in range(-2, 8)
        ],
        "serving_by_id": [
            {
                "id": FIRST_ID + n,
                "event_time": _random_time(rng),
                "country_code": rng.choice(["UA", "UA", "XA", None]),
                "coordinates": rng.choice(["30.000,50.000", "", None]),
                **existing_fields,
            }
            for n in range(-10, 100, 3)
        ],
        "sentiment_labels": [
            {
                "post_id": row["id"] + 3,
                "sentiment": rng.choice(["Positive", "neutral", None]),
            }
            for row in posts[-20:]
        ]
        + [
            {"post_id": row["id"], "sentiment": _sentiment_label(row["text"])}
            for row in posts[:600]
        ],
        "sentiment_lexicon": _rows_with_ids(
            ["entry_id", "term", "weight"],
            [
                ("good", 1),
                ("GOOD", 3),
                ("good", None),
                ("bad", -2),
                ("Добре", 5),
                ("муки́", -5),
            ]
            + [("a b", 4), (None, 2), ("eth", None), ("", 1)],
        ),
        "track_rules": _rows_with_ids(["rule_id", "terms"], zip(RULES)),
        "country_boxes": _countries(),
        "gazetteer": _rows_with_ids(
            [
                "town_id",
                "town",
                "other_names",
                "country_code",
                "lon",
                "lat",
                "population",
            ],
            [
                ("Twin", None, "UA", 30.125, 50.0, None),
                ("twin ", ["Інша", None], "UA", 29.875, 50.0, 10),
                ("TWIN", [""], "XA", 29.875, 50.0, 10),
                ("Dateline", [], "XH", -179.9, 10.0, 5),
                ("Pole", [], None, -160.0, 89.9, 1),
                (None, ["ua"], "UA", math.nan, 0.0, 1),
                ("Nowhere", [], "XB", None, None, 1),
                ("Beyond", [], "XB", 360.0, 0.0, 1),
            ],
        ),
    }


def _random_time(rng: Random) -> datetime:
    """Pick a timestamp from a coarse grid, so that values tie or are exactly a threshold apart."""
    hours = rng.choice(
        [0, 0, 12, 24, 36, 36, 36, 108, 156, 167, 168, 169, 180, 300, 312]
    )
    return timestamp_at(
        hours=hours,
        seconds=rng.choice([0, 0, 1, 99, 100, 1800, 3599, 3600, 3601, 5402]),
    )


def _random_post(rng: Random, post_id: int) -> dict[str, Any]:
    choice, event_time = rng.choice, _random_time(rng)
    created_at = format_feed_timestamp(
        event_time.astimezone(timezone(timedelta(minutes=choice([0, 0, 120, -330]))))
    )
    many_tags = [f"t{n}" for n in rng.sample(range(60), 20)]
    row = post(
        post_id,
        author=choice([1] * 12 + [None, *range(2, 30)]),
        point=choice(POINTS * 2 + BAD_POINTS),
        tags=choice(
            [rng.choices(TAGS, k=rng.randrange(4))] * 60 + [None] * 3 + [many_tags]
        ),
        mentions=rng.choices(
            [None, "USER1", "user2", "user30", "silent"], k=choice([0, 0, 1, 3])
        ),
        links=rng.choices(LINKS, k=rng.randrange(3)),
        location=choice(LOCATIONS),
        created_at=choice(
            [created_at] * 12
            + [created_at.upper(), "Xyz" + created_at[3:], choice(BAD_TIMES)]
        ),
        received_at=event_time
        + timedelta(microseconds=choice([-1500, 0, 4200e6, 4200e6 + 1, 2e11])),
        text=choice(
            [" ".join(rng.choices(WORDS, k=3))] * 9
            + [None, "", "😀" * 200, "bad " * 300]
        ),
        source=choice(["web", "Web", "phone", None]),
        lang=choice(["uk", "en", "und", "", None]),
        in_reply_to_status_id=choice(
            [None, FIRST_ID, 5, *range(post_id - 3, post_id + 2)]
        ),
        quoted_status_id=choice([None, None, FIRST_ID, post_id]),
        place={
            "country": choice(["Someland", "ж" * 51, None]),
            "country_code": choice(["UA"] * 6 + ["XA"] * 3 + ["XB", "ua", "", None]),
            "full_name": choice(["Twin", "Twin", "twin", None]),
        },
    )
    return row | choice([{}] * 9 + [{"place": None}] * 2 + [{"entities": None}])


def _random_payload(rng: Random) -> str | None:
    """Generate a payload, usually a post. IDs repeat to produce conflicting duplicates."""
    post_id = FIRST_ID + rng.randrange(150)
    row = _random_post(rng, post_id) | rng.choice([{}, {}, {"retweet_count": "12"}])
    if row["author"]:
        row["author"] |= {
            "verified": rng.choice([True, "true"]),
            "followers_count": post_id % 7,
        }
    payload = make_payload(
        row, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    delete_notice = json.dumps({"delete": {"status": {"id": post_id}}})
    invalid_payloads = [
        None,
        "",
        " \t\r\n",
        "null",
        "{}",
        "<html>slow down</html>",
        f"[{payload}]",
        payload[: payload.rindex(":") + 1],
        payload[:-1],
        make_payload(row | {"id": str(post_id)}),
        make_payload(row | {"id": 1.5}),
        delete_notice[:-1],
        json.dumps({"delete": {"status": {"id": str(post_id)}}}),
        json.dumps({"limit": {"track": rng.randrange(1000)}}),
    ]
    delete_notices = [delete_notice] * 4 + [
        delete_notice.replace("delete", f"{_unicode_escape('d')}elete")
    ] * 2
    equivalent_payloads = [
        f" \n{payload}\r\n",
        payload.replace('"UA"', f'"U{_unicode_escape("A")}"'),
    ] * 5
    return rng.choice(
        [payload] * 35 + equivalent_payloads + invalid_payloads + delete_notices
    )


def _unicode_escape(character: str) -> str:
    return rf"\u{ord(character):04x}"


def _random_topic_records(rng: Random) -> list[dict[str, Any]]:
    truncated_utf8 = '{"id": 1, "text": "ї'.encode()[:-1]
    records = [
        topic_record(
            0, truncated_utf8, datetime(2024, 3, 8, 12, tzinfo=UTC), partition=3
        ),
        topic_record(7, None, topic="nulls"),
    ]
    for topic, partition, offset, count in [
        ("tweets", 0, 2**16 - 100, 300),
        ("tweets", 1, 2**40, 120),
        ("tweets", 2, 0, 40),
        ("tweets_test", 0, 5, 20),
    ]:
        for n in range(count):
            offset += rng.choice(
                [1] * 30 + [2, 3, 2**17] if n > 150 else [1] * 30 + [2]
            )
            sent_at = timestamp_at(
                hours=12 * (24 * n // count + rng.randrange(3)), seconds=n % 3 * 50
            )
            records.append(
                topic_record(offset, _random_payload(rng), sent_at, partition, topic)
            )
    return records


def _random_delimited_line(rng: Random) -> str | None:
    fields = [rng.choice(["", " x ", "ї"]) for _ in range(65)]
    fields[DELIMITED_POSITIONS["created_at"]] = rng.choice(
        [format_feed_timestamp(_random_time(rng)), "soon"]
    )
    fields[DELIMITED_POSITIONS["text"]] = rng.choice(["plain"] * 5 + ['"with, comma"'])
    fields[DELIMITED_POSITIONS["country_code"]] = rng.choice(["UA"] * 4 + ["ua", ""])
    return rng.choice(
        [",".join(fields[:size]) for size in (65, 65, 56, 42, 10, 0)] + [None]
    )


def _random_commits(rng: Random) -> list[dict[str, Any]]:
    consumers = [
        ("serving", "tweets", 0, 2**16),
        ("serving", "tweets", 1, 2**40 + 60),
        ("serving", "tweets", 9, 0),
        ("serving", "tweets_test", 2, 30),
        ("ahead", "tweets", 0, 2**50),
        ("behind", "tweets", 1, 40),
        ("lost", "gone", 0, 40),
    ]
    return [
        {
            "group_name": group,
            "topic": topic,
            "partition_no": partition,
            "next_offset": base_offset + rng.randrange(-30, 30, 10),
            "committed_at": timestamp_at(hours=rng.randrange(3)),
        }
        for group, topic, partition, base_offset in consumers * 8
    ]


def _countries() -> list[dict[str, Any]]:
    def make_country(
        code: str, bbox: tuple, ring: list[tuple] | None
    ) -> dict[str, Any]:
        outline = ring and [
            vertex and dict(zip(("lon", "lat"), vertex)) for vertex in ring
        ]
        return {
            "country_code": code,
            **dict(zip(HOME_BBOX._fields, bbox)),
            "outline": outline,
        }

    world_ring = [(-170, -80), (170, -80), (170, 80), (-170, 80)]
    return [
        make_country(
            "UA",
            HOME_BBOX,
            [(25, 45), (30, 45), (35, 48), (35, 52), (30, 50), (25, 52)],
        ),
        make_country("XA", (35, 40, 45, 55), [(35, 40), (45, 40), (45, 55), (35, 55)]),
        make_country("XB", (-1, -1, 0, 0), [(-1, -1), (1, -1), (1, 0), (-1, 0)]),
        make_country("XH", (175, 0, -176, 20), None),
        make_country("", (-200, 80, 200, 100), [(0, 0), (50, 50)]),
        make_country("AA", (0, 60, 50, 40), [*world_ring, (0, math.nan)]),
        make_country("AB", (0, 0, 0, 0), [*world_ring, (None, 0)]),
        make_country("AC", (30.5, 45, 30.25, 55), [*world_ring, None]),
    ]


def _sentiment_label(text: str | None) -> str:
    return "positive" if text and ("btc" in text or "Good" in text) else "negative"


def _rows_with_ids(columns: list[str], rows: Any) -> list[dict[str, Any]]:
    return [dict(zip(columns, (n, *row))) for n, row in enumerate(rows)]
