"""End-to-end tests for the pipeline from documents to packed sequences."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from placefeed.llm.queries import TOKENIZER
from placefeed.llm.tokenizing import SHORT_ID_TYPE, get_tokenizer_path
from placefeed.storage import materialize
from tests.llm.corpus import (
    create_df,
    preserves_colliding_columns,
    prose,
    add_colliding_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEMS_SCHEMA = "item_id long, text string"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The email address is synthetic test data.
    benchmark_text = prose(30, 100)
    email = "jo.doe@mail.example.com"
    texts = {n: prose(200, n) for n in range(10)}
    texts |= {10: None, 11: "", 12: "1 2 3", 13: texts[0], 14: f"{texts[1]} more"}
    texts |= {15: f"{prose(90, 15)} {benchmark_text}", 16: f"{prose(4000, 16)} {email}"}
    rows = [
        (n, text, None if n == 2 else "aa", None, None) for n, text in texts.items()
    ]
    rows += [
        (20 + n, prose(200, n, "абвгд"), "bb", "source", 0) for n in range(10)
    ] + rows[3:4]
    create_df(spark, ITEMS_SCHEMA, [(1, benchmark_text)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    docs_df = add_colliding_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    expected_dtypes = docs_df.dtypes
    doc_ids = {row[0] for row in rows}
    dropped_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        output_rows = docs_df.collect()
        assert docs_df.dtypes == expected_dtypes and preserves_colliding_columns(
            output_rows
        )
        dropped_by_stage.append(
            doc_ids - (doc_ids := {row.doc_id for row in output_rows})
        )
    assert dropped_by_stage == [{10, 11, 12}, {13, 14}, {15}, set()] and len(
        output_rows
    ) == len(doc_ids)
    assert [
        row.doc_id for row in output_rows if row.text != texts.get(row.doc_id, row.text)
    ] == [16]
    assert all(
        email not in row.text and row.n_chars == len(row.text) for row in output_rows
    )

    pieces = (
        corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path))
        .orderBy("piece")
        .collect()
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    for doc in output_rows:
        token_bytes = b"".join(
            piece.ids for piece in pieces if piece.doc_id == doc.doc_id
        )
        assert (
            tokenizer.decode(np.frombuffer(token_bytes, SHORT_ID_TYPE)[:-1].tolist())
            == doc.text
        )


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    create_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_df(spark, ITEMS_SCHEMA, []).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
