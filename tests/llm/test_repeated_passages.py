"""Tests for repeated passage deduplication."""

import random

import numpy as np
import pytest

from placefeed.llm import repeated_passages
from placefeed.llm.plain_sql import PASSAGE_REMOVALS
from placefeed.llm.queries import passage_removals
from placefeed.llm.repeated_passages import remove_repeated_passages, hash_windows
from tests.comparing import assert_matches_statement, assert_rows
from tests.llm.corpus import (
    create_documents_df,
    preserves_colliding_columns,
    prose,
    add_colliding_columns,
)


def brute_force_deduplicate_passages(texts, window_size):
    seen, deduplicated = set(), []
    for text in texts:
        words = text.split()
        windows = [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]
        removed_indices = {
            i + j
            for i, window in enumerate(windows)
            if window in seen
            for j in range(window_size)
        }
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
        seen.update(windows)
    return deduplicated


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_statement(
        passage_removals(spark, data_dir), data_dir, PASSAGE_REMOVALS
    )


def test_hash_windows_computes_polynomial_hashes():
    word_hashes = np.random.default_rng(0).integers(1 << 64, size=30, dtype=np.uint64)
    windows = [word_hashes[i : i + 4].tolist() for i in range(27)]
    expected = [
        sum(w * 31 ** (j + 1) for j, w in enumerate(window)) % 2**64
        for window in windows
    ]
    assert hash_windows(word_hashes, 4, 31).tolist() == expected
    assert not len(hash_windows(word_hashes[:3], 4))


@pytest.mark.parametrize("windows_at_once", [50, 1 << 20])
def test_overlapping_duplicates_match_brute_force(spark, monkeypatch, windows_at_once):
    monkeypatch.setattr(repeated_passages, "_WINDOWS_AT_ONCE", windows_at_once)
    monkeypatch.setattr(
        repeated_passages, "_TEXT_BYTES_PER_BUCKET", 10 * windows_at_once
    )
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcd", k=rng.randint(0, 60))) for _ in range(150)]
    rows = rng.sample(list(enumerate(texts, -70)), len(texts))
    actual = (
        remove_repeated_passages(create_documents_df(spark, rows), 6)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text.split() for row in actual] == brute_force_deduplicate_passages(
        texts, 6
    )
    assert all(row.n_words - row.n_removed == len(row.text.split()) for row in actual)
    assert all(
        a.end < b.start for row in actual for a, b in zip(row.removed, row.removed[1:])
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a b c a b c", "a b c a b c", 6, 0, []),
        (1, "a b c a b c", "a b c a b c", 6, 0, []),
        (2, "x\ta\nb\x0bc  y\nz", "x\ty\nz", 6, 3, [(1, 4)]),
        (2, "A b c a\xa0b c", "A b c a\xa0b c", 5, 0, []),
        (3, None, None, 0, 0, []),
        (4, " ", " ", 0, 0, []),
        (None, "a b c", "a b c", 3, 0, []),
    ]
    docs_df = add_colliding_columns(
        create_documents_df(spark, [row[:2] for row in rows])
    )
    cleaned_df = remove_repeated_passages(docs_df, 3)
    result_df = cleaned_df.select("doc_id", "text", "n_words", "n_removed", "removed")
    assert_rows(result_df, [(row[0], *row[2:]) for row in rows])
    assert preserves_colliding_columns(cleaned_df.collect())
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_detects_duplicate_passage_at_end_of_long_document(spark):
    passage = prose(50, 1)
    docs_df = create_documents_df(
        spark, [(1, passage), (2, f"{prose(200_000, 2)} {passage}")]
    )
    removed_df = remove_repeated_passages(docs_df).select("doc_id", "removed")
    assert_rows(removed_df, [(1, []), (2, [(200_000, 200_050)])])
