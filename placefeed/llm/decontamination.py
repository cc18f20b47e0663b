"""Benchmark decontamination: detect exact and fuzzy matches of benchmark items in documents.

Items and item-sized windows of each document are hashed with enough independent CGK walks to reach
a target recall. Each candidate match is then verified by exact word-level edit distance. Windows
that share too few bigrams and trigrams with the benchmark to be within that distance are pruned
before hashing, which does not reduce recall (the q-gram lemma).

Documents are never shuffled. The benchmark is indexed in bounded-size chunks, and each chunk
requires one pass over the documents.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from placefeed.llm.batches import (
    rows_to_batches,
    chunked,
    hash_ngrams,
    map_arrow_partitions,
    batches_to_rows,
    hash_words,
)
from placefeed.llm.edit_distance import WalkHasher, find_best_substring_match
from placefeed.llm.frames import broadcast_if_small, row_key, unique_column_name
from placefeed.storage import materialize

_MAX_WINDOW_WIDTH = 64
_WINDOW_WIDTHS = sorted({round(_MAX_WINDOW_WIDTH / 1.25**step) for step in range(20)})
_NGRAM_LENGTHS = (2, 3)
_SLOTS_PER_WORD = 16
_WORDS_PER_CHUNK = 1 << 18
_ROW_OVERHEAD_WORDS = 16
_WINDOWS_AT_ONCE = 256
_ITEM_BYTES_PER_FETCH = 8 << 20
_ALPHANUMERIC_ONLY = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
# Matches kana and Chinese characters (one word each), or non-ASCII symbols other than accents.
_CJK_OR_PUNCTUATION = re.compile(
    r"([\u3040-\u30ff\u3400-\u9fff])|[\x80-\xbf\u2000-\u303f\ufeff-\uff0f]"
)
_MAYBE_CJK_OR_PUNCTUATION = re.compile(r"[\x80-\xbf\u2000-\uffff]")
_LEAKS_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("row_key", "doc_id", "item_id", "item_words", "edits", "end")
    ]
)


@dataclass(frozen=True)
class MatchTolerance:
    """Matching thresholds and target recall for benchmark items.

    Up to `edit_percent` percent of an item's words may be substituted, inserted or deleted. A match
    at that limit is found with probability `recall`, closer matches more often, and exact matches
    always. Items shorter than `min_words` words are ignored because they would match by chance.
    """

    edit_percent: int = 20
    recall: float = 0.99
    min_words: int = 5

    def edits(self, num_words: int) -> int:
        """Return the maximum number of edits allowed for an item of `num_words` words."""
        return num_words * self.edit_percent // 100


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    words_per_pass: int = 500_000,
) -> DataFrame:
    """Return one row per document and `benchmark` item found in its `text`.

    The columns are `doc_id`, `item_id`, `item_words`, `edits` (edit distance of the best match)
    and `end` (its exclusive end offset, in words). Matching ignores case and punctuation. Null
    and empty texts never match, and the result is deduplicated.
    """
    return (
        _match_benchmark_items(docs, benchmark, tolerance, words_per_pass)
        .drop("row_key")
        .distinct()
    )


def remove_contaminated_docs(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    words_per_pass: int = 500_000,
) -> DataFrame:
    """Drop rows in which `find_leaks` detects an item, checking each row's text independently."""
    key_col = unique_column_name(docs, "key")
    leaked_keys = _match_benchmark_items(
        docs, benchmark, tolerance, words_per_pass
    ).select(col("row_key").alias(key_col))
    return docs.join(
        broadcast_if_small(leaked_keys.distinct()),
        row_key() == col(key_col),
        "left_anti",
    )


def hash_normalized_words(text: str | None) -> np.ndarray:
    """Hash each word of `text` after case folding and removing punctuation."""
    normalized = (text or "").casefold()
    if not normalized.isascii() and _MAYBE_CJK_OR_PUNCTUATION.search(normalized):
        normalized = _CJK_OR_PUNCTUATION.sub(r" \1 ", normalized)
    return hash_words(normalized.encode().translate(_ALPHANUMERIC_ONLY))


class BenchmarkIndex:
    """Locality-sensitive hash (LSH) index of benchmark items, with one table per window width."""

    def __init__(self, items: Sequence[np.ndarray], tolerance: MatchTolerance) -> None:
        self._items, self._tolerance = items, tolerance
        locations = defaultdict(list)
        max_edits = defaultdict(int)
        for item_idx, words in enumerate(items):
            num_segments = math.ceil(len(words) / _MAX_WINDOW_WIDTH)
            for width, offset in _covering_windows(len(words), num_segments):
                locations[width].append((item_idx, offset))
                # By the pigeonhole principle, some segment has at most the average number of edits.
                max_edits[width] = max(
                    max_edits[width], tolerance.edits(len(words)) // num_segments
                )
        self._tables = [
            _KeyTable.of(items, locations[width], width, max_edits[width], tolerance)
            for width in sorted(locations)
        ]
        self._slot_bits = max(_SLOTS_PER_WORD * sum(map(len, items)), 1).bit_length()
        self._tables_with_gram = np.zeros(1 << self._slot_bits, np.uint32)
        for bit, table in enumerate(self._tables):
            for item_idx, offset in table.places:
                window = items[item_idx][offset : offset + table.width]
                for length in _NGRAM_LENGTHS:
                    self._tables_with_gram[self._slots(window, length)] |= 1 << bit

    def search(
        self, texts: Sequence[np.ndarray]
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, item index, edits, end) for each item's best match in each text."""
        # Pad so that a window can still cover a match truncated at the start or end of a text.
        padding = np.zeros(self._tolerance.edits(_MAX_WINDOW_WIDTH) + 1, np.uint64)
        words = np.concatenate(
            [padding, *(part for text in texts for part in (text, padding))]
        )
        strides = (len(text) + len(padding) for text in texts[:-1])
        text_starts = list(accumulate(strides, initial=len(padding)))
        hits = {
            n: self._tables_with_gram.take(self._slots(words, n))
            for n in _NGRAM_LENGTHS
        }
        hits = {
            n: (np.flatnonzero(masks), masks[masks > 0]) for n, masks in hits.items()
        }
        candidates = defaultdict(set)
        for bit, table in enumerate(self._tables):
            positions = {
                n: pos[masks & (1 << bit) > 0] for n, (pos, masks) in hits.items()
            }
            for start, item_idx, offset in table.collisions(
                words, table.viable(positions, len(words))
            ):
                text_idx = max(
                    bisect_right(text_starts, start + table.width // 2) - 1, 0
                )
                candidates[text_idx, item_idx].add(
                    start - text_starts[text_idx] - offset
                )
        for (text_idx, item_idx), item_starts in candidates.items():
            best_match = min(
                self._verify(texts[text_idx], self._items[item_idx], item_starts),
                default=None,
            )
            if best_match:
                yield text_idx, item_idx, *best_match

    def _verify(
        self, text: np.ndarray, item: np.ndarray, candidate_starts: set[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield (edits, end) for the best match within tolerance near each candidate cluster."""
        max_edits = self._tolerance.edits(len(item))
        margin = max_edits + min(len(item), _MAX_WINDOW_WIDTH)
        starts = np.array(sorted(candidate_starts))
        pattern = item.tolist()
        for cluster in np.split(
            starts, np.flatnonzero(np.diff(starts) > len(item)) + 1
        ):
            span_start = max(int(cluster[0]) - margin, 0)
            span = text[span_start : cluster[-1] + len(item) + margin].tolist()
            if sum(map(set(span).__contains__, pattern)) >= len(item) - max_edits:
                distance, end = find_best_substring_match(pattern, span)
                if distance <= max_edits:
                    yield distance, span_start + end

    def _slots(self, words: np.ndarray, length: int) -> np.ndarray:
        return (hash_ngrams(words, length) >> (64 - self._slot_bits)).view(np.int64)


@dataclass(frozen=True)
class _KeyTable:
    """Sorted LSH keys for all item windows of a given width."""

    width: int
    worst_edits: int
    hasher: WalkHasher
    places: list[tuple[int, int]]  # (item index, offset) of each window
    keys: np.ndarray
    owners: np.ndarray  # window index of each key

    @classmethod
    def of(
        cls,
        items: Sequence[np.ndarray],
        locations: list[tuple[int, int]],
        width: int,
        max_edits: int,
        tolerance: MatchTolerance,
    ) -> _KeyTable:
        target_edits = min(math.ceil(width * tolerance.edit_percent / 100), max_edits)
        hasher = WalkHasher.for_recall(width, target_edits, tolerance.recall)
        windows = np.array(
            [items[idx][offset : offset + width] for idx, offset in locations]
        )
        chunks = np.array_split(windows, math.ceil(len(windows) / _WINDOWS_AT_ONCE))
        keys = np.concatenate([hasher.keys(chunk) for chunk in chunks]).reshape(
            len(windows), -1
        )
        order = np.argsort(keys, axis=None)
        window_indices = (order // keys.shape[1]).astype(np.int32)
        return cls(
            width, max_edits, hasher, locations, keys.ravel()[order], window_indices
        )

    def viable(
        self, ngram_positions: dict[int, np.ndarray], num_words: int
    ) -> np.ndarray:
        """Return the start offsets of windows that pass the q-gram count filter.

        `ngram_positions` maps each n-gram length to the positions of n-grams found in the index.
        A single edit changes at most n of an item's n-grams.
        """
        is_candidate = np.ones(max(num_words - self.width + 1, 0), bool)
        for length, hits in ngram_positions.items():
            last_offset = self.width - length
            min_hits = last_offset + 1 - length * self.worst_edits
            if min_hits > 0:
                max_span = last_offset + self.worst_edits
                first_hits = hits[: max(len(hits) - min_hits + 1, 0)]
                last_hits = hits[min_hits - 1 :]
                is_dense = last_hits - first_hits <= max_span
                covered = np.zeros(len(is_candidate), bool)
                for first, last in zip(
                    first_hits[is_dense].tolist(), last_hits[is_dense].tolist()
                ):
                    covered[max(last - max_span, 0) : first + 1] = True
                is_candidate &= covered
        return np.flatnonzero(is_candidate)

    def collisions(
        self, words: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (start, item index, offset) for each text and item window pair sharing a key."""
        for i in range(0, len(starts), _WINDOWS_AT_ONCE):
            batch_starts = starts[i : i + _WINDOWS_AT_ONCE]
            windows = sliding_window_view(words, self.width)[batch_starts]
            keys = self.hasher.keys(windows).reshape(len(batch_starts), -1)
            low = np.searchsorted(self.keys, keys)
            rows, columns = np.nonzero(self.keys.take(low, mode="clip") == keys)
            high = np.searchsorted(self.keys, keys[rows, columns], "right")
            counts = high - low[rows, columns]
            hits = np.arange(counts.sum()) + np.repeat(high - counts.cumsum(), counts)
            pairs = np.unique(
                np.repeat(batch_starts[rows], counts) * len(self.places)
                + self.owners[hits]
            )
            for pair in pairs.tolist():
                start, window_idx = divmod(pair, len(self.places))
                yield start, *self.places[window_idx]


def _covering_windows(num_words: int, num_segments: int) -> set[tuple[int, int]]:
    """Split an item evenly and return (width, offset) of windows at both ends of each segment."""
    bounds = [num_words * i // num_segments for i in range(num_segments + 1)]
    windows = set()
    for start, end in zip(bounds, bounds[1:]):
        width = max(width for width in _WINDOW_WIDTHS if width <= end - start)
        windows |= {(width, start), (width, end - width)}
    return windows


def _match_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance,
    words_per_pass: int,
) -> DataFrame:
    texts_df = docs.select(row_key(), col("doc_id").cast("long"), "text")
    match_dfs = [docs.sparkSession.createDataFrame(_LEAKS_SCHEMA.empty_table())]
    for items in chunked(
        _items(benchmark, tolerance), lambda item: len(item[1]), words_per_pass
    ):
        index = BenchmarkIndex([words for _, words in items], tolerance)
        item_metadata = [(item_id, len(words)) for item_id, words in items]
        match_dfs.append(
            materialize(
                map_arrow_partitions(
                    texts_df,
                    partial(_search_partition, index, item_metadata),
                    _LEAKS_SCHEMA,
                )
            )
        )
    return reduce(DataFrame.union, match_dfs)


def _items(
    benchmark: DataFrame, tolerance: MatchTolerance
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each eligible item's ID and word hashes, fetching one bounded partition at a time."""
    items = benchmark.select(col("item_id").cast("long"), "text")
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    partitioned_df = items.repartition(math.ceil(total_bytes / _ITEM_BYTES_PER_FETCH))
    for item_id, text in partitioned_df.toLocalIterator():
        if len(words := hash_normalized_words(text)) >= max(tolerance.min_words, 1):
            yield item_id, words


def _search_partition(
    index: BenchmarkIndex,
    items: list[tuple[int, int]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    docs = (
        (key, doc_id, hash_normalized_words(text))
        for key, doc_id, text in batches_to_rows(batches)
    )
    leaks = (
        (*chunk[doc_idx][:2], *items[item_idx], edits, end)
        for chunk in chunked(
            docs, lambda doc: len(doc[2]) + _ROW_OVERHEAD_WORDS, _WORDS_PER_CHUNK
        )
        for doc_idx, item_idx, edits, end in index.search(
            [words for _, _, words in chunk]
        )
    )
    return rows_to_batches(leaks, _LEAKS_SCHEMA)
