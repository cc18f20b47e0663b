"""Tests for benchmark decontamination with fuzzy matching."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placefeed.llm.decontamination import (
    BenchmarkIndex,
    MatchTolerance,
    find_leaks,
    hash_normalized_words,
    remove_contaminated_docs,
)
from placefeed.llm.edit_distance import (
    WalkHasher,
    find_best_substring_match,
    generate_edited_pairs,
)
from placefeed.llm.queries import benchmark_leaks, read_table
from tests.comparing import assert_rows
from tests.llm.corpus import (
    create_documents_df,
    create_df,
    preserves_colliding_columns,
    prose,
    add_colliding_columns,
    generate_words,
)

ITEMS_SCHEMA = "item_id long, text string"


def apply_random_edits(words, num_edits, rng):
    result = list(words)
    for new_word in generate_words(num_edits, rng.randrange(10**9)):
        pos = rng.randrange(len(result))
        result[pos : pos + 1] = rng.choice([[new_word], [new_word, result[pos]], []])
    return result


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    column = list(range(len(pattern) + 1))
    candidates = [(column[-1], 0)]
    for end, symbol in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (pattern_symbol != symbol),
                    prev_column[row + 1] + 1,
                    column[-1] + 1,
                )
            )
        candidates.append((column[-1], end))
    assert find_best_substring_match(pattern, text) == min(candidates)


def test_hamming_distance_grows_with_edit_distance():
    rng = np.random.default_rng(0)
    hasher = WalkHasher.random(40, 8, rng)
    pairs = [
        generate_edited_pairs(40, num_edits, 200, rng) for num_edits in (0, 1, 4, 30)
    ]
    distances = [
        (hasher.embed(left) != hasher.embed(right)).mean() for left, right in pairs
    ]
    assert distances == sorted(distances) and distances[0] == 0
    assert distances[1] < 0.25 and distances[3] > 0.8


@pytest.mark.parametrize("length", [5, 9, 15, 40, 70, 400])
def test_reaches_target_recall_at_max_edit_distance(length):
    rng = random.Random(length)
    items = [generate_words(length, seed) for seed in range(200)]
    index = BenchmarkIndex(
        [hash_normalized_words(" ".join(item)) for item in items], MatchTolerance()
    )
    for num_edits, min_recall in [(0, 1), (length // 5, 0.99)]:
        paddings = [
            generate_words(rng.choice([0, 30]), -seed - 1000)
            for seed in range(len(items))
        ]
        texts = [
            [*padding, *apply_random_edits(item, num_edits, rng), *padding]
            for item, padding in zip(items, paddings)
        ]
        matches = list(
            index.search([hash_normalized_words(" ".join(text)) for text in texts])
        )
        assert all(
            text_idx == item_idx and distance <= num_edits
            for text_idx, item_idx, distance, _ in matches
        )
        assert len(matches) >= min_recall * len(items)


def test_benchmark_leaks_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = []
    items = read_table(spark, data_dir, "benchmark").collect()
    for doc in read_table(spark, data_dir, "documents").collect():
        text = hash_normalized_words(doc.text).tolist()
        for item in items:
            pattern = hash_normalized_words(item.text).tolist()
            distance, end = find_best_substring_match(pattern, text)
            if distance <= len(pattern) // 5:
                expected.append((doc.doc_id, item.item_id, len(pattern), distance, end))
    assert expected
    assert_rows(benchmark_leaks(spark, data_dir), expected)


@pytest.mark.parametrize("words_per_pass", [10, 1000])
def test_handles_edge_case_rows(spark, words_per_pass):
    item, item_prefix = prose(20, 1), prose(10, 1)
    items = [
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (4, "too short"),
        (5, "春眠不觉晓处处闻啼鸟"),
    ]
    contaminated_rows = [
        (1, item),
        (1, item),
        (2, "“" + item.upper().replace(" ", ",\xa0") + "”"),
        (None, f"{prose(150_000, 2)} {item}"),
        (4, "他说春眠不觉晓，处处闻啼鸟。"),
    ]
    clean_rows = [
        (1, "too short"),
        (5, None),
        (6, ""),
        (None, f"{item_prefix} {prose(10, 3)}"),
    ]
    docs_df = add_colliding_columns(
        create_documents_df(spark, contaminated_rows + clean_rows)
    )
    benchmark_df = create_df(spark, ITEMS_SCHEMA, items)
    assert_rows(
        find_leaks(docs_df, benchmark_df, words_per_pass=words_per_pass),
        [
            (1, 1, 20, 0, 20),
            (2, 1, 20, 0, 20),
            (None, 1, 20, 0, 150_020),
            (4, 5, 10, 0, 12),
        ],
    )
    decontaminated_df = remove_contaminated_docs(
        docs_df, benchmark_df, words_per_pass=words_per_pass
    )
    assert_rows(decontaminated_df.select("doc_id", "text"), clean_rows)
    assert decontaminated_df.columns == docs_df.columns and preserves_colliding_columns(
        decontaminated_df.collect()
    )


def test_empty_tables(spark):
    docs_df = create_documents_df(spark, [(1, prose(9, 1))])
    benchmark_df = create_df(spark, ITEMS_SCHEMA, [(1, prose(9, 1))])
    assert find_leaks(docs_df, create_df(spark, ITEMS_SCHEMA, [])).collect() == []
    assert (
        remove_contaminated_docs(docs_df, create_df(spark, ITEMS_SCHEMA, [])).count()
        == 1
    )
    assert (
        remove_contaminated_docs(create_documents_df(spark, []), benchmark_df).collect()
        == []
    )
