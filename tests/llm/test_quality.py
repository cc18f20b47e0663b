"""Tests for compression-based quality scoring."""

import numpy as np
import pytest

from placefeed.llm.quality import fit_quality_model, score_quality
from placefeed.llm.queries import quality_scores, read_table
from tests.llm.corpus import (
    create_documents_df,
    create_df,
    preserves_colliding_columns,
    prose,
    add_colliding_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def junk(count, seed):
    # Synthetic text, deliberately corrupted for the test.
    return prose(count, seed).upper().replace(" ", "!!! ### ")


@pytest.fixture(scope="module")
def model(spark):
    texts = [(n, (prose if n % 2 else junk)(150, n)) for n in range(80)] + [
        (80, None),
        (81, ""),
    ]
    labels = [(n, n % 2) for n in range(82)] + [
        (1, 1),
        (None, 1),
        (3, None),
        (999, 0),
        (5, 7),
    ]
    return fit_quality_model(
        add_colliding_columns(create_documents_df(spark, texts)),
        create_df(spark, LABELS_SCHEMA, labels),
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_dir):
    scores_df = quality_scores(spark, data_dir)
    rows = (
        scores_df.filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert scores_df.count() == read_table(spark, data_dir, "documents").count()
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            > 0.8
        )
    assert np.mean([(row.score - row.quality) ** 2 for row in rows]) < 0.04


def test_score_reflects_entire_text(spark, model):
    texts = [
        (1, prose(300, 1) + " " + junk(30_000, 2)),
        (2, junk(300, 1) + " " + prose(30_000, 2)),
    ]
    mostly_junk, mostly_prose = score_quality(
        create_documents_df(spark, texts), model
    ).collect()
    assert mostly_junk.score < 0.1 and mostly_prose.score > 0.9


def test_scores_edge_case_rows(spark, model):
    docs_df = add_colliding_columns(
        create_documents_df(spark, [(1, None), (2, ""), (None, "😀"), (None, "😀")])
    )
    rows = score_quality(docs_df, model).collect()
    assert preserves_colliding_columns(rows) and all(0 < row.score < 1 for row in rows)
    assert (
        rows[0].advantage == rows[1].advantage == model.typical and rows[2] == rows[3]
    )
    assert score_quality(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([(1, 1), (2, 1)], 0.7, 0.8)]
)
def test_falls_back_to_prior_when_classes_are_missing(spark, labels, low, high):
    docs_df = create_documents_df(spark, [(1, prose(20, 1)), (2, prose(20, 2))])
    scores_df = score_quality(
        docs_df, fit_quality_model(docs_df, create_df(spark, LABELS_SCHEMA, labels))
    )
    assert all(low <= row.score <= high for row in scores_df.collect())
