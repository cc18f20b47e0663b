"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np

from placefeed.llm.minhash import MinHasher
from placefeed.llm.near_duplicates import group_near_duplicates, remove_near_duplicates
from placefeed.llm.queries import near_duplicate_groups, read_table
from tests.comparing import assert_rows
from tests.llm.corpus import (
    create_documents_df,
    preserves_colliding_columns,
    prose,
    add_colliding_columns,
    generate_words,
)


def brute_force_near_duplicates(rows, shingle_size):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            hash(tuple(words[start : start + shingle_size])) for start in starts
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        is_candidate = (
            left
            and right_id not in groups[left_id]
            and 0.5 < len(right) / len(left) < 2
        )
        if is_candidate and 100 * len(left & right) >= 80 * len(left | right):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in shingles
    ]


def test_near_duplicate_groups_match_brute_force(spark, data_dir):
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    assert_rows(
        near_duplicate_groups(spark, data_dir), brute_force_near_duplicates(rows, 2)
    )


def test_tiled_buckets_preserve_matches_near_threshold(spark):
    rng = random.Random(5)
    base_words = generate_words(100, 1)
    chain_words = generate_words(400, 2)
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    for seed in range(300):
        variant = list(base_words)
        for new_word in generate_words(rng.randint(3, 9), 10 + seed):
            variant[rng.randrange(100)] = new_word
        texts.append(" ".join(variant))
    texts += texts[40:41] * 150
    rows = list(enumerate(rng.sample(texts, len(texts))))
    expected = brute_force_near_duplicates(rows, 2)
    assert 10 < sum(is_representative for *_, is_representative in expected) < 250
    groups_df = group_near_duplicates(
        create_documents_df(spark, rows), 2, block_shingles=20_000
    )
    assert_rows(groups_df, expected)


def test_handles_edge_case_rows_and_exact_threshold(spark):
    long_text = prose(100_000, 3)
    texts = [
        None,
        None,
        "",
        " \n",
        "One",
        "oNE\t",
        "É",
        "é",
        "a b c d e f",
        "a b c d e",
        "a b c d",
    ]
    rows = list(enumerate([*texts, long_text, f"{long_text} end"], -3))
    docs_df = add_colliding_columns(
        create_documents_df(spark, [*rows, rows[4], (None, "One")])
    )
    expected = brute_force_near_duplicates(rows, 2)
    assert [row[0] for row in expected if not row[3]] == [2, 6, 9]
    assert_rows(group_near_duplicates(docs_df, 2), expected)


def test_deduplication_keeps_one_row_per_group(spark):
    text, other_text = prose(200, 1), prose(200, 2)
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (3, other_text),
        (4, None),
        (None, text),
    ]
    docs_df = add_colliding_columns(
        create_documents_df(spark, rows).select("text", "doc_id")
    )
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and preserves_colliding_columns(
        deduplicated_df.collect()
    )
    assert_rows(deduplicated_df.select("doc_id"), [(None,), (1,), (3,), (4,)])


def test_empty_input_returns_no_rows(spark):
    assert remove_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_odd_sketches_estimate_high_similarities_accurately():
    hasher = MinHasher(1, 80, 1e-6)
    for overlap, similarity, tolerance in [
        (195, 195 / 205, 0.015),
        (178, 178 / 222, 0.03),
    ]:
        estimates = []
        for seed in range(100):
            words = generate_words(400 - overlap, seed)
            texts = " ".join(words[:200]), " ".join(words[-200:])
            sketches = [hasher.sign(text.encode())[3] for text in texts]
            estimates.append(
                hasher.estimate(*(np.frombuffer(s, np.uint64) for s in sketches))
            )
        assert np.sqrt(np.mean((np.array(estimates) - similarity) ** 2)) < tolerance
        assert min(estimates) > hasher.least_estimate > 0.65
