"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from tokenizers import Tokenizer, pre_tokenizers

from placefeed.llm.batches import (
    rows_to_batches,
    chunked,
    map_arrow_partitions,
    batches_to_rows,
)

# Token ids are packed as little-endian uint32, or as uint16 if they fit.
ID_TYPE = np.dtype("<u4")
SHORT_ID_TYPE = np.dtype("<u2")

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "piece": "int32",
        "start": "int64",
        "length": "int64",
        "ids": "binary",
    }
)
_BYTES_PER_CHUNK = 4 << 20
_ROW_OVERHEAD_BYTES = 64
_MAX_CACHED_WORDS = 750_000
_WORDS_PER_CALL = 512
_BYTE_VALUES = np.arange(256)
_IS_SPACE = np.isin(_BYTE_VALUES, list(b" \t\n\r"))
_IS_VISIBLE = (_BYTE_VALUES > 32) & (_BYTE_VALUES < 127)
_IS_ALPHANUMERIC = np.array([bytes([value]).isalnum() for value in range(256)])
# UTF-8 lead bytes for U+00C0 to U+07FF, a range that contains no whitespace.
_IS_VISIBLE_TWO_BYTE_LEAD = (_BYTE_VALUES >= 0xC3) & (_BYTE_VALUES <= 0xDF)
# Indexed by (byte, next byte): whether byte-level BPE always has a token boundary between them.
_IS_TOKEN_BOUNDARY = np.outer(_IS_VISIBLE, _IS_SPACE) | np.outer(
    _IS_ALPHANUMERIC, _IS_VISIBLE & ~_IS_ALPHANUMERIC
)


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    eos_id: int,
    id_type: np.dtype = ID_TYPE,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split into pieces of at most `max_tokens` ids.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (packed `id_type` values). Only documents over the limit are split, and only the first
    piece may be short. Null or empty text yields just `eos_id`. Each row is a separate document
    regardless of its `doc_id`. Special token strings in the input are encoded as ordinary text.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json, id_type)
        eos_bytes = np.array(eos_id, id_type).tobytes()
        for rows in chunked(
            batches_to_rows(batches),
            lambda row: len(row[1]) + _ROW_OVERHEAD_BYTES,
            _BYTES_PER_CHUNK,
        ):
            doc_ids, texts = zip(*rows)
            pieces = (
                (doc_id, *piece)
                for doc_id, ids in zip(doc_ids, encoder.encode(texts))
                for piece in _split_into_pieces(
                    ids + eos_bytes, max_tokens, id_type.itemsize
                )
            )
            yield from rows_to_batches(pieces, _PIECES_SCHEMA)

    text = coalesce("text", lit("")).cast("binary")
    texts = docs.select(col("doc_id").cast("long"), text.alias("text"))
    return map_arrow_partitions(texts, tokenize_partition, _PIECES_SCHEMA)


class Encoder:
    """Encodes UTF-8 texts as packed token ids.

    Byte-level BPE never merges across words, and words recur throughout a corpus. For these
    tokenizers, encodings are cached per word, which gives the same ids several times faster.
    """

    def __init__(self, tokenizer_json: str, id_type: np.dtype = ID_TYPE) -> None:
        self._id_type = id_type
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._by_word = _encodes_words_independently(self._tokenizer)
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.array([len(token or "") for token in tokens])

    def encode(self, texts: tuple[bytes, ...]) -> list[bytes]:
        """Return the packed token ids for each text."""
        if not self._by_word:
            return [self._ids([text]).tobytes() for text in texts]
        words, first_word_indices = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self._look_up(unique_words), pa.large_binary())
        _, offsets, data = ids.take(dict_encoded.indices).buffers()
        bounds = np.frombuffer(offsets, np.int64)[first_word_indices].tolist()
        return [data[start:end].to_pybytes() for start, end in zip(bounds, bounds[1:])]

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        cache_misses = list(filterfalse(self._known.__contains__, words))
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            self._learn(cache_misses[start : start + _WORDS_PER_CALL])
        return list(map(self._known.__getitem__, words))

    def _learn(self, words: list[bytes]) -> None:
        # Concatenate words that the pre-tokenizer will split again, as one input encodes faster.
        joinable, standalone = [], []
        for word in words:
            (
                joinable
                if word[:1] == b" " and word.decode()[-1].isalnum()
                else standalone
            ).append(word)
        words = joinable + standalone
        ids = self._ids([b"".join(joinable), *standalone])
        word_ends = np.cumsum([0, *map(len, words)])
        bounds = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), word_ends, side="right"
        )
        packed, bounds = ids.tobytes(), (bounds * ids.itemsize).tolist()
        self._known.update(
            zip(words, (packed[a:b] for a, b in zip(bounds, bounds[1:])))
        )

    def _ids(self, parts: list[bytes]) -> np.ndarray:
        """Encode each part independently and return the concatenated token ids."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [[part.decode() for part in parts]],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        return np.array(encoding.ids, self._id_type)


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _split_words(texts: tuple[bytes, ...]) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words at guaranteed token boundaries.

    Returns the words and the index of each text's first word, ending with the total word count.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_bounds = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _IS_TOKEN_BOUNDARY.ravel()[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[2:-1] |= _IS_VISIBLE_TWO_BYTE_LEAD[data[:-2]] & _IS_SPACE[data[2:]]
    is_boundary[text_bounds] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return words, np.searchsorted(offsets, text_bounds)


def _split_into_pieces(
    ids: bytes, max_tokens: int, bytes_per_id: int
) -> Iterator[tuple[int, int, int, bytes]]:
    n_tokens = len(ids) // bytes_per_id
    for piece_idx, end in enumerate(
        range((n_tokens - 1) % max_tokens + 1, n_tokens + 1, max_tokens)
    ):
        start = max(end - max_tokens, 0)
        yield piece_idx, start, end - start, ids[
            start * bytes_per_id : end * bytes_per_id
        ]
