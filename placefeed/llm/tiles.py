"""Compare the documents within a tile, a bounded subset of the candidate pairs.

A tile has a left and a right side, and a document may be on both. Each left document is paired
with every later right document. Pairs are evaluated within the task and never shuffled, so the
output has at most one row per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa

from placefeed.llm.batches import rows_to_batches, batches_to_rows
from placefeed.llm.minhash import MinHasher

LEFT, BOTH, RIGHT = 0, 1, 2
TILE_KEY_COLUMNS = ("bucket", "left_block", "right_block")
TILE_MEMBERS_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in (*TILE_KEY_COLUMNS, "side", "doc_id", "component", "n_shingles")
    ]
    + [("sketch", pa.binary())]
)
LINKS_SCHEMA = pa.schema([("source", pa.int64()), ("target", pa.int64())])


def screen_tiles(
    hasher: MinHasher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep the tile members that have at least one candidate match by MinHash sketch.

    Input rows must follow `TILE_MEMBERS_SCHEMA` and be sorted by tile and side.
    """

    def iter_candidate_rows() -> Iterator[tuple]:
        for tile in _iter_tiles(batches):
            is_candidate = np.zeros(len(tile.seats), bool)
            for left_idx, right_indices in tile.candidates(hasher):
                is_candidate[left_idx] = is_candidate[right_indices] = True
            yield from (tile.seats[idx] for idx in np.flatnonzero(is_candidate))

    return rows_to_batches(iter_candidate_rows(), TILE_MEMBERS_SCHEMA)


def link_tiles(
    hasher: MinHasher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Return links between components as `LINKS_SCHEMA` rows, verified on full shingle sets.

    Input rows must follow `TILE_MEMBERS_SCHEMA` plus a trailing text column, and be sorted by tile
    and side.
    """
    return rows_to_batches(
        (link for tile in _iter_tiles(batches) for link in tile.link(hasher)),
        LINKS_SCHEMA,
    )


@dataclass
class _Tile:
    seats: list[tuple]
    sides: np.ndarray
    components: np.ndarray
    sizes: np.ndarray
    sketches: np.ndarray

    def candidates(self, hasher: MinHasher) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each left member's index with those of its candidates in other components."""
        first_right = np.count_nonzero(self.sides == LEFT)
        for left_idx in range(
            min(np.count_nonzero(self.sides != RIGHT), len(self.seats) - 1)
        ):
            start = max(first_right, left_idx + 1)
            size = self.sizes[left_idx]
            right_indices = start + np.flatnonzero(
                (self.components[start:] != self.components[left_idx])
                & (100 * self.sizes[start:] >= hasher.percent * size)
                & (100 * size >= hasher.percent * self.sizes[start:])
            )
            if len(right_indices):
                estimates = hasher.estimate(
                    self.sketches[left_idx], self.sketches[right_indices]
                )
                if len(
                    candidate_indices := right_indices[
                        estimates >= hasher.least_estimate
                    ]
                ):
                    yield left_idx, candidate_indices

    def link(self, hasher: MinHasher) -> Iterator[tuple[int, int]]:
        """Merge the components of similar documents, and yield one link for each merge."""
        hashes = np.concatenate([hasher.shingles(member[-1]) for member in self.seats])
        unique_hashes, shingle_ids = np.unique(hashes, return_inverse=True)
        shingle_sets = np.split(shingle_ids, np.cumsum(self.sizes))
        last_seen_in = np.full(len(unique_hashes), -1, np.int32)
        for left_idx, right_indices in self.candidates(hasher):
            last_seen_in[shingle_sets[left_idx]] = left_idx
            sizes = self.sizes[right_indices]
            is_shared = (
                last_seen_in[
                    np.concatenate([shingle_sets[idx] for idx in right_indices])
                ]
                == left_idx
            )
            n_shared = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes)
            is_similar = 100 * n_shared >= hasher.percent * (
                self.sizes[left_idx] + sizes - n_shared
            )
            source, targets = self.components[left_idx], np.unique(
                self.components[right_indices[is_similar]]
            )
            self.components[np.isin(self.components, targets)] = source
            yield from ((int(source), target) for target in targets.tolist())


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[_Tile]:
    for _, rows in groupby(
        batches_to_rows(batches), lambda row: row[: len(TILE_KEY_COLUMNS)]
    ):
        members = list(rows)
        columns = dict(zip(TILE_MEMBERS_SCHEMA.names, zip(*members)))
        numeric_columns = (
            np.array(columns[name]) for name in ("side", "component", "n_shingles")
        )
        sketches = np.frombuffer(b"".join(columns["sketch"]), np.uint64).reshape(
            len(members), -1
        )
        yield _Tile(members, *numeric_columns, sketches)
