"""Deduplicate passages across documents, keeping them in the earliest document.

Each sliding window of words gets a Rabin-Karp hash. The hashes are shuffled into buckets, where
occurrences outside a hash's earliest document are marked as repeats. The repeated hashes are joined
back to their documents, and the matching windows are merged into intervals and removed.

A second, independent hash selects the bucket. A false match requires both hashes to collide, and
buckets have a fixed size, so its probability stays below 1e-12 per window at any scale.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, isnotnull, length

from placefeed.llm.batches import (
    chunked,
    map_arrow_partitions,
    make_row_udf,
    batches_to_rows,
    find_run_starts,
    mix64,
    hash_words,
)
from placefeed.llm.frames import (
    get_shuffle_partitions,
    unique_column_name,
    with_struct_fields,
)

# Arbitrary odd bases for the two polynomial hashes, which are computed modulo 2^64.
_HASH_BASE = 0xD1342543DE82EF95
_BUCKET_BASE = 0xAF251AF3B0F025B5
_TEXT_BYTES_PER_BUCKET = 8 << 20
_BUCKETS_PER_TASK = 16
_WINDOWS_AT_ONCE = 1 << 20
_ROW_OVERHEAD_WINDOWS = 16
_IS_SPACE = np.array([bytes([value]).isspace() for value in range(256)])
_PACKED_WINDOWS_SCHEMA = "bucket int, repeated boolean, hashes binary, doc_ids binary"
_REPEATS_SCHEMA = "hash long, doc_id long"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start:long,end:long>>"


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove from `text` each run of `window` words found in a document with a smaller `doc_id`.

    Adds `n_words`, `n_removed`, and `removed`, the maximal half-open intervals [`start`, `end`)
    of removed word positions. Words are split on ASCII whitespace and compared exactly. Windows
    are matched against the original input, and the remaining text is unchanged. Null text has no
    words and stays null. Rows sharing a `doc_id` are not deduplicated against each other, and rows
    with a null `doc_id` are excluded from matching.
    """
    texts = docs.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("long"), col("text").cast("binary")
    )
    text_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    min_buckets = max(text_bytes / _TEXT_BYTES_PER_BUCKET, 1)
    n_partitions = max(
        get_shuffle_partitions(docs), math.ceil(min_buckets / _BUCKETS_PER_TASK)
    )
    buckets = n_partitions * math.ceil(min_buckets / n_partitions)
    hashes_col = unique_column_name(docs, "hashes")
    packed_windows = map_arrow_partitions(
        texts, partial(_bucket_windows, window, buckets), _PACKED_WINDOWS_SCHEMA
    )
    by_bucket = packed_windows.repartitionById(
        n_partitions, "bucket"
    ).sortWithinPartitions("bucket")
    repeats = map_arrow_partitions(by_bucket, _find_repeats, _REPEATS_SCHEMA)
    repeats_by_doc = repeats.groupBy("doc_id").agg(
        collect_list("hash").alias(hashes_col)
    )
    remove_repeats_udf = make_row_udf(partial(_remove_repeats, window), _RESULT_SCHEMA)
    joined = docs.join(repeats_by_doc, "doc_id", "left")
    return with_struct_fields(
        joined, remove_repeats_udf(col("text").cast("binary"), hashes_col)
    ).drop(hashes_col)


def hash_windows(
    word_hashes: np.ndarray, window: int, base: int = _HASH_BASE
) -> np.ndarray:
    """Return each window's Rabin-Karp hash: the sum of its j-th word hash times `base`^(j + 1)."""
    n_windows = max(len(word_hashes) - window + 1, 0)
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(
        word_hashes * np.full(len(word_hashes), base, np.uint64).cumprod(),
        out=prefix_sums[1:],
    )
    inverse_factors = np.full(n_windows, pow(base, -1, 1 << 64), np.uint64)
    inverse_factors[:1] = 1
    return (prefix_sums[window:] - prefix_sums[:n_windows]) * inverse_factors.cumprod()


def _bucket_windows(
    window: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash each document's windows and yield them packed by bucket.

    Within a chunk, only the earliest window per hash goes to that hash's bucket. Those in later
    documents are known repeats and are bucketed by document to avoid skew from frequent passages.
    """
    docs = ((doc_id, hash_words(text)) for doc_id, text in batches_to_rows(batches))
    eligible_docs = (doc for doc in docs if len(doc[1]) >= window)
    for chunk in chunked(eligible_docs, lambda doc: len(doc[1]), _WINDOWS_AT_ONCE):
        ids, texts = zip(*chunk)
        word_hashes = np.concatenate(texts)
        row_idx = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
        starts = np.flatnonzero(
            row_idx[: len(row_idx) - window + 1] == row_idx[window - 1 :]
        )
        hashes = hash_windows(word_hashes, window)[starts]
        doc_ids = np.array(ids, np.int64)[row_idx[starts]]
        is_earliest, is_repeat = _earliest_and_repeat_masks(hashes, doc_ids)
        window_keys = mix64(
            hash_windows(word_hashes, window, _BUCKET_BASE)[starts[is_earliest]]
        )
        doc_keys = mix64(doc_ids[is_repeat].view(np.uint64))
        yield _pack_windows(
            window_keys % buckets, False, hashes[is_earliest], doc_ids[is_earliest]
        )
        yield _pack_windows(
            doc_keys % buckets, True, hashes[is_repeat], doc_ids[is_repeat]
        )


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each document's repeated hashes. The packed input rows must be sorted by bucket."""
    for _, bucket_rows in groupby(batches_to_rows(batches), itemgetter(0)):
        yield from _find_repeats_in_bucket(bucket_rows)


def _find_repeats_in_bucket(bucket_rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Yield the repeats in one bucket, retaining only one window per hash between chunks."""
    hashes = np.empty(0, np.uint64)
    doc_ids = np.empty(0, np.int64)
    for chunk in chunked(
        bucket_rows,
        lambda row: len(row[2]) // 8 + _ROW_OVERHEAD_WINDOWS,
        _WINDOWS_AT_ONCE,
    ):
        yield _to_repeats_batch(*_unpack_windows(chunk, repeated=True))
        new_hashes, new_doc_ids = _unpack_windows(chunk, repeated=False)
        hashes = np.append(hashes, new_hashes)
        doc_ids = np.append(doc_ids, new_doc_ids)
        is_earliest, is_repeat = _earliest_and_repeat_masks(hashes, doc_ids)
        yield _to_repeats_batch(hashes[is_repeat], doc_ids[is_repeat])
        hashes = hashes[is_earliest]
        doc_ids = doc_ids[is_earliest]


def _earliest_and_repeat_masks(
    hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for one window per hash in its earliest document, and for all in later ones."""
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    sorted_ids = doc_ids[order]
    starts = find_run_starts(sorted_hashes)
    counts = np.diff(starts, append=len(order))
    in_later_doc = sorted_ids > np.repeat(
        np.minimum.reduceat(sorted_ids, starts), counts
    )
    is_earliest, is_repeat = np.zeros((2, len(order)), bool)
    is_earliest[order[~in_later_doc][find_run_starts(sorted_hashes[~in_later_doc])]] = (
        True
    )
    is_repeat[order[in_later_doc]] = True
    return is_earliest, is_repeat


def _pack_windows(
    buckets: np.ndarray, repeated: bool, hashes: np.ndarray, doc_ids: np.ndarray
) -> pa.RecordBatch:
    """Return one row per bucket, with its windows packed into binary columns."""
    # Downcast first: NumPy sorts narrow integer types in linear time.
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = find_run_starts(buckets[order])
    packed = (
        pa.array(
            [part.tobytes() for part in np.split(values[order], starts)[1:]],
            pa.binary(),
        )
        for values in (hashes, doc_ids)
    )
    columns = [
        buckets[order[starts]].astype(np.int32),
        np.full(len(starts), repeated),
        *packed,
    ]
    return pa.record_batch(columns, ["bucket", "repeated", "hashes", "doc_ids"])


def _unpack_windows(
    packed_rows: list[tuple], repeated: bool
) -> tuple[np.ndarray, np.ndarray]:
    hashes = b"".join(row[2] for row in packed_rows if row[1] == repeated)
    doc_ids = b"".join(row[3] for row in packed_rows if row[1] == repeated)
    return np.frombuffer(hashes, np.uint64), np.frombuffer(doc_ids, np.int64)


def _to_repeats_batch(hashes: np.ndarray, doc_ids: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"hash": hashes.view(np.int64), "doc_id": doc_ids})


def _remove_repeats(
    window: int, text: bytes | None, repeats: list[int] | None
) -> tuple:
    if text is None:
        return None, 0, 0, []
    if not repeats:
        return text, len(text.split()), 0, []
    word_hashes = hash_words(text)
    repeated_hashes = np.array(repeats, np.int64).view(np.uint64)
    window_starts = np.flatnonzero(
        np.isin(hash_windows(word_hashes, window), repeated_hashes)
    )
    gap_indices = np.flatnonzero(np.diff(window_starts) > window)
    starts = np.append(window_starts[:1], window_starts[gap_indices + 1])
    ends = np.append(window_starts[gap_indices], window_starts[-1:]) + window

    is_space = _IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    retained_spans = zip([0, *offsets[ends]], [*offsets[starts], len(text)])
    removed_spans = list(zip(starts.tolist(), ends.tolist()))
    return (
        b"".join(text[a:b] for a, b in retained_spans),
        len(word_hashes),
        int((ends - starts).sum()),
        removed_spans,
    )
