"""Best-two-fit bin packing of document pieces into training sequences.

Pieces of equal length are interchangeable, so one packing plan is computed for the whole corpus
from its length histogram, whose size depends only on the capacity. Spark then numbers the pieces
of each length and joins them to their positions in that plan.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
)

from placefeed.storage import materialize

_MIN_CAPACITY_FRACTIONS = (0, 1 / 12, 1 / 6, 1 / 4)
_PLAN_COLUMNS = (
    "length",
    "first",
    "last",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, contiguous from 0.

    Pieces need a `doc_id`, a `piece` number and a `length` from 1 to `capacity`; any other length
    raises ValueError. Every row gets its own position, including duplicates. Ties between pieces
    of equal length are broken by content, so the result does not depend on partitioning.
    """
    materialized = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    plan_rows = np.array(
        list(_build_packing_plan(histogram, capacity)), np.int64
    ).reshape(-1, len(_PLAN_COLUMNS))
    plan = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(_PLAN_COLUMNS, plan_rows.T)))
    )
    assigned = (
        _number_pieces_by_length(materialized, histogram)
        .join(broadcast(plan), "length")
        .filter(col("number").between(col("first"), col("last")))
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (number - first) div per_sequence AS sequence_id",
        "first_offset + (number - first) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per `sequence_id` with `length`, `ids` and ordered `pieces`."""
    parts = array_sort(
        collect_list(struct("offset", "doc_id", "piece", "length", "ids"))
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Counter, int]]:
    """Pack a length histogram into bins and return (lengths in a bin, number of such bins) pairs.

    Each bin is filled greedily, longest first. Its shortest piece is then swapped for the two
    unpacked pieces that best fill the gap, if they waste less space (Friesen and Langston, 1991).
    Swaps can use up the very short pieces that later bins need, so several minimum lengths for a
    swapped-in piece are tried, and the plan with the fewest bins is returned.
    """
    plans = (
        list(_generate_bins(histogram, capacity, int(fraction * capacity)))
        for fraction in _MIN_CAPACITY_FRACTIONS
    )
    return min(plans, key=lambda plan: sum(num_bins for _, num_bins in plan))


def _generate_bins(
    histogram: Mapping[int, int], capacity: int, min_swap_length: int
) -> Iterator[tuple[Counter, int]]:
    unpacked = np.zeros(capacity + 1, np.int64)
    unpacked[list(histogram)] = list(histogram.values())
    while unpacked.any():
        lengths = _fill_greedily(unpacked, capacity)
        free_space = capacity - sum(lengths)
        if free_space and len(lengths) > 1:
            pair = _find_best_fit_pair(
                unpacked, free_space + lengths[-1], min_swap_length
            )
            if sum(pair) > lengths[-1]:
                unpacked[lengths.pop()] += 1
                np.subtract.at(unpacked, pair, 1)
                lengths += pair
        pattern = Counter(lengths)
        extra_bins = int(
            min(unpacked[length] // count for length, count in pattern.items())
        )
        np.subtract.at(unpacked, lengths, extra_bins)
        yield pattern, 1 + extra_bins


def _fill_greedily(unpacked: np.ndarray, free_space: int) -> list[int]:
    """Repeatedly remove the longest piece that fits from `unpacked`, and return the lengths."""
    lengths = []
    while len(fitting_lengths := np.flatnonzero(unpacked[: free_space + 1])):
        lengths.append(int(fitting_lengths[-1]))
        unpacked[lengths[-1]] -= 1
        free_space -= lengths[-1]
    return lengths


def _find_best_fit_pair(unpacked: np.ndarray, gap: int, min_length: int) -> list[int]:
    """Return the two piece lengths that best fill `gap`, or an empty list if no pair fits.

    Ties go to the most balanced pair, to conserve short pieces.
    """
    lengths = np.flatnonzero(unpacked[:gap])
    shorter = lengths[(min_length <= lengths) & (lengths <= gap // 2)]
    longer = lengths[np.searchsorted(lengths, gap - shorter, side="right") - 1]
    pair_sums = np.where(
        (longer > shorter) | (unpacked[shorter] > 1), shorter + longer, 0
    )
    if not pair_sums.any():
        return []
    best_index = np.flatnonzero(pair_sums == pair_sums.max())[-1]
    return [int(longer[best_index]), int(shorter[best_index])]


def _build_packing_plan(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield plan rows that map pieces `first` to `last` of a length to sequences and offsets."""
    assigned, sequence_id = Counter(), 0
    for pattern, num_bins in best_two_fit(histogram, capacity):
        offset = 0
        for length, count in pattern.items():
            yield length, assigned[length], assigned[
                length
            ] + count * num_bins - 1, count, sequence_id, offset
            assigned[length] += count * num_bins
            offset += count * length
        sequence_id += num_bins


def _number_pieces_by_length(
    pieces: DataFrame, histogram: Mapping[int, int]
) -> DataFrame:
    """Return each piece as `row`, with its `length` and its `number` among pieces of that length.

    Each length is numbered in shards with cumulative offsets, so that a common length does not
    skew a single task. A length with n pieces gets about sqrt(n) shards.
    """
    max_length = max(histogram, default=0)
    shard_counts = [
        math.isqrt(histogram.get(length, 0)) + 1 for length in range(max_length + 1)
    ]
    num_shards = lit(np.array(shard_counts))[col("length").cast("int")]
    sharded = pieces.select(
        struct("*").alias("row"),
        "length",
        pmod(xxhash64("doc_id", "piece"), num_shards).alias("shard"),
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    shard_offsets = sharded.groupBy("length", "shard").count()
    shard_offsets = shard_offsets.select(
        "length", "shard", (running_total - col("count")).alias("before")
    )
    shard_window = Window.partitionBy("length", "shard").orderBy(xxhash64("row"))
    number = col("before") + row_number().over(shard_window) - 1
    return sharded.join(shard_offsets, ["length", "shard"]).select(
        "row", "length", number.alias("number")
    )
