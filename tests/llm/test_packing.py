"""Tests for document tokenization and sequence packing."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from placefeed.llm.packing import assemble_sequences, best_two_fit, pack
from placefeed.llm.queries import TOKENIZER, packed_pieces, read_table
from placefeed.llm.tokenizing import (
    ID_TYPE,
    Encoder,
    tokenize_into_pieces,
    get_tokenizer_path,
)
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    create_df,
    preserves_colliding_columns,
    prose,
    add_colliding_columns,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'.,!1éж中😀×",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def load_reference_tokenizer(name=TOKENIZER):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_packed_without_gaps(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name):
    encoder = Encoder(Path(get_tokenizer_path(name)).read_text())
    reference_encode = load_reference_tokenizer(name)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        encoded = encoder.encode(tuple(text.encode() for text in texts))
        assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in encoded] == list(
            map(reference_encode, texts)
        )

    assert_matches_reference()


def test_packs_all_tokens_with_near_optimal_sequence_count(spark, data_dir):
    reference_encode = load_reference_tokenizer()
    expected = []
    for doc in read_table(spark, data_dir, "documents").collect():
        ids = np.array([*reference_encode(doc.text), 2], ID_TYPE)
        starts = [0, *range(len(ids) % 1024 or 1024, len(ids), 1024)]
        for piece_idx, (start, piece_tokens) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            expected.append(
                (
                    doc.doc_id,
                    piece_idx,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    packed_df = packed_pieces(spark, data_dir)
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    min_sequences = math.ceil(sum(piece[3] for piece in expected) / 1024)
    assert (
        min_sequences
        <= assert_packed_without_gaps(packed_df.collect(), 1024)
        <= 1.01 * min_sequences
    )


def test_replaces_shortest_piece_with_better_fitting_pair():
    bins = list(best_two_fit({4: 2, 3: 4}, 10))
    assert bins == [(Counter({4: 1, 3: 2}), 2)]


@pytest.mark.parametrize("seed", range(20))
def test_packing_plan_assigns_each_piece_exactly_once(seed):
    rng = random.Random(seed)
    histogram = Counter(
        {rng.randint(1, 60): rng.choice([1, 2, 7, 10**9]) for _ in range(25)}
    )
    assigned_counts = Counter()
    for bin_pattern, num_bins in best_two_fit(histogram, 60):
        assert num_bins > 0 and sum(bin_pattern.elements()) <= 60
        assigned_counts.update(
            {length: count * num_bins for length, count in bin_pattern.items()}
        )
    assert assigned_counts == histogram


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, prose(3000, 1)),
        (4, "a b"),
        (4, "a b"),
        (None, "x" * 5000),
    ]
    pieces_df = tokenize_into_pieces(
        add_colliding_columns(create_documents_df(spark, rows)),
        get_tokenizer_path(TOKENIZER),
        64,
        2,
    )
    unpacked_pieces = []
    for sequence in assemble_sequences(pack(pieces_df, 64)).collect():
        ids = np.frombuffer(sequence.ids, ID_TYPE).tolist()
        assert len(ids) == sequence.length <= 64
        unpacked_pieces += [
            (p.doc_id or 0, p.piece, ids[p.offset :][: p.length])
            for p in sequence.pieces
        ]
    reference_encode = load_reference_tokenizer()
    sorted_rows = sorted(rows, key=lambda row: row[0] or 0)
    expected = [
        token for _, text in sorted_rows for token in (*reference_encode(text), 2)
    ]
    assert [token for *_, ids in sorted(unpacked_pieces) for token in ids] == expected


def test_tie_breaking_is_independent_of_partitioning(spark):
    pieces_df = add_colliding_columns(
        create_df(spark, PIECES_SCHEMA, [(n, 0, 3 + n % 2) for n in range(300)])
    )
    packed_df = pack(pieces_df, 10)
    assert (
        preserves_colliding_columns(packed_df.collect())
        and assert_packed_without_gaps(packed_df.collect(), 10) == 113
    )
    assert_rows(pack(pieces_df.repartition(5), 10), collect_sorted_rows(packed_df))


def test_empty_input_returns_no_rows_and_invalid_lengths_raise(spark):
    empty_df = tokenize_into_pieces(
        create_documents_df(spark, []), get_tokenizer_path(TOKENIZER), 8, 2
    )
    assert pack(empty_df, 8).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack(create_df(spark, PIECES_SCHEMA, [(1, 0, 9), (2, 0, None), (3, 0, 8)]), 8)
