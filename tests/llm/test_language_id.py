"""Tests for language identification with error-correcting output codes."""

import numpy as np
import pytest

from placefeed.llm.language_id import (
    LanguageModel,
    code_distance,
    build_codewords,
    fit_language_model,
    identify_languages,
    filter_unambiguous_language,
)
from placefeed.llm.queries import document_languages, read_table
from tests.llm.corpus import (
    create_documents_df,
    create_df,
    preserves_colliding_columns,
    prose,
    add_colliding_columns,
)

ALPHABETS = {"aa": "abcde", "bb": "klmno", "cc": "абвгд"}


def create_labelled_df(spark, alphabets, extra_rows=()):
    rows = [
        (lang, prose(60, seed, alphabets[lang]))
        for lang in alphabets
        for seed in range(20)
    ]
    return create_df(spark, "lang string, text string", [*rows, *extra_rows])


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        create_labelled_df(
            spark, ALPHABETS, [(None, "xyz"), ("zz", None), ("zz", "123")]
        )
    )


def test_predicts_language_of_held_out_documents(spark, data_dir):
    labels_df = read_table(spark, data_dir, "documents").select("doc_id", "lang")
    rows = document_languages(spark, data_dir).join(labels_df, "doc_id").collect()
    assert len(rows) == labels_df.count() and all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.held_out for row in rows]) == pytest.approx(0.25, abs=0.05)
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) > 0.98
    assert np.mean([row.ambiguous for row in rows]) < 0.01


@pytest.mark.parametrize("languages", [4, 6, 7, 40])
def test_decoding_corrects_bit_errors(languages):
    codewords = build_codewords(languages)
    assert code_distance(codewords) >= codewords.shape[1] / 4
    decoder = LanguageModel([], codewords, None, None, np.ones(codewords.shape))
    for language_idx, codeword in enumerate(codewords):
        received = 5.0 * codeword
        received[: (code_distance(codewords) - 1) // 2] *= -1
        assert decoder.decode(received).argmax() == language_idx


def test_distinguishes_many_languages_with_overlapping_alphabets(spark):
    alphabets = {
        f"l{n}": "abcdefghijklmnopqrstuvwxyz"[2 * n : 2 * n + 6] for n in range(10)
    }
    docs_df = create_documents_df(
        spark, [(n, prose(40, 99, alphabets[f"l{n}"])) for n in range(10)]
    )
    predictions = identify_languages(
        docs_df, fit_language_model(create_labelled_df(spark, alphabets))
    ).collect()
    assert all(row.lang_pred == f"l{row.doc_id}" for row in predictions)


def test_handles_edge_case_texts(spark, model):
    long_text = prose(500, 1, ALPHABETS["aa"]) + " " + prose(60_000, 2, ALPHABETS["cc"])
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = €"),
        (None, long_text),
        (5, "ab cde"),
        (5, "ab cde"),
    ]
    docs_df = add_colliding_columns(create_documents_df(spark, rows)).selectExpr(
        "*", "'stale' AS score"
    )
    predictions = identify_languages(docs_df, model).collect()
    assert model.languages == ["aa", "bb", "cc"] and preserves_colliding_columns(
        predictions
    )
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "cc",
        "aa",
        "aa",
    ]
    assert [row.score for row in predictions[:3]] == [0, 0, 0]


def test_filters_out_ambiguous_and_non_alphabetic_texts(spark, model):
    mixed_text = prose(300, 5, ALPHABETS["aa"]) + " " + prose(300, 5, ALPHABETS["bb"])
    docs_df = create_documents_df(
        spark,
        [(1, mixed_text), (2, prose(30, 77, ALPHABETS["bb"])), (3, "42"), (4, None)],
    )
    assert [
        row.doc_id for row in filter_unambiguous_language(docs_df, model).collect()
    ] == [2]


@pytest.mark.parametrize(
    ("letters", "expected"), [({}, ("und", 0)), ({"aa": "abc"}, ("aa", 1))]
)
def test_model_with_zero_or_one_language(spark, letters, expected):
    trivial_model = fit_language_model(create_labelled_df(spark, letters))
    (row,) = identify_languages(
        create_documents_df(spark, [(1, "abc")]), trivial_model
    ).collect()
    assert (row.lang_pred, row.score) == expected
    assert (
        identify_languages(create_documents_df(spark, []), trivial_model).collect()
        == []
    )
