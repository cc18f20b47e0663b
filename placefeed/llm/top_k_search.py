"""Exact top-k maximum inner product search over integer vectors.

Candidates are scanned in descending norm order, and a query terminates early once no remaining
vector can reach its k-th score. Vectors are projected onto the singular vectors of all candidates,
which concentrates most of an inner product in its leading terms. A pair is scored exactly only if
those terms plus the Cauchy-Schwarz bound on the residual can reach the k-th score.

Candidates are materialized once and are not shuffled again. Queries are sent to the candidate
partitions in blocks of bounded size. Each block searches the highest-norm candidates first, in
tiers of increasing size, and all tasks of a tier start from the thresholds set by earlier tiers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    desc,
    floor,
    lit,
    pmod,
    size,
    transform,
    when,
    xxhash64,
)

from placefeed.llm.batches import map_arrow_partitions
from placefeed.llm.frames import let
from placefeed.operators.ranking import first_per_key, top_k_per_group
from placefeed.storage import materialize, materialize_with_metric

# Below this squared norm, every inner product fits in a 64-bit integer.
_MAX_SQUARED_NORM = 9e18
_PRINCIPAL_ENERGY_RATIO = 0.75
_TIER_GROWTH_FACTOR = 16
_QUERIES_PER_CHUNK = 2048
_CANDIDATES_PER_CHUNK = 256
_COMPONENTS_PER_CHUNK = 1 << 21
# Bounds are widened by this fraction of the product of norms, well above any rounding error.
_ROUNDING_TOLERANCE = 1e-6
_NO_SCORE = np.iinfo(np.int64).min
_MATCH_DTYPE = np.dtype(
    [("query", np.int64), ("vec_id", np.int64), ("score", np.int64)]
)
_MATCHES_SCHEMA = pa.schema(dict.fromkeys(("query_id", "vec_id", "score"), pa.int64()))


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x).

    Returns null if any component is null or non-finite, or if the squared norm would overflow int64.
    """

    def to_integers(scaled: Column) -> Column:
        return when(
            _squared_norm(scaled) < _MAX_SQUARED_NORM,
            transform(scaled, lambda x: floor(x)),
        )

    return let(transform(vector, lambda x: x.cast("double") * scale), to_integers)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    components_per_block: int = 1 << 21,
) -> DataFrame:
    """Return up to `k` candidates with the highest inner product for each query.

    Both inputs have a `vec_id` and an integer `vector`, as produced by `quantize`. Returns
    `query_id`, `rank` (1-based), `vec_id` and `score`. Ties go to the smaller id, and self-matches
    are excluded. Rows with a null id or vector are dropped, and duplicate ids keep the vector that
    sorts first. Vectors with fewer dimensions than others are zero-padded.
    """
    queries, query_count, query_dim = _stored(queries)
    candidates, candidate_count, candidate_dim = _stored(candidates)
    dim = max(query_dim, candidate_dim, 1)
    axes = _compute_principal_axes(candidates, dim)
    tiers = _split_into_norm_tiers(candidates, candidate_count)
    num_blocks = max(math.ceil(query_count * (dim + k) / components_per_block), 1)
    block_id = pmod(xxhash64("vec_id"), lit(num_blocks))
    results = (
        _search_query_block(queries.filter(block_id == i), tiers, axes, k)
        for i in range(num_blocks)
    )
    return reduce(DataFrame.union, results).select(
        "query_id", "rank", "vec_id", "score"
    )


@dataclass(frozen=True)
class ProjectedVectors:
    """Vectors sorted by descending norm, with their projections onto the principal axes."""

    ids: np.ndarray
    exact: np.ndarray
    lengths: np.ndarray
    leading: np.ndarray
    residuals: np.ndarray  # Upper bound on the norm of the remaining components

    @classmethod
    def of(cls, batch: pa.RecordBatch, axes: np.ndarray) -> ProjectedVectors:
        """Sort a batch of `vec_id` and `vector` rows and project it onto the orthonormal `axes`."""
        ids = batch["vec_id"].to_numpy()
        vectors = _to_matrix(batch, len(axes))
        norms = np.linalg.norm(vectors, axis=1)
        order = np.lexsort((ids, -norms))
        vectors, norms = vectors[order], norms[order]
        leading = vectors.astype(float) @ axes
        squared_residuals = np.maximum(norms**2 - (leading**2).sum(axis=1), 0)
        return cls(
            ids[order],
            vectors,
            norms,
            leading,
            np.sqrt(squared_residuals) + _ROUNDING_TOLERANCE * norms,
        )


class TopKSearch:
    """Incremental top-k search state for a chunk of queries.

    `best` holds the current top matches, and `multiplied` counts the exact inner products computed.
    `known` maps query ids to score thresholds already reached by `k` other candidates.
    """

    def __init__(
        self, queries: ProjectedVectors, k: int, known: dict[int, int]
    ) -> None:
        self.queries, self.k = queries, k
        self.best = np.empty(0, _MATCH_DTYPE)
        self.multiplied = 0
        self._to_reach = np.array(
            [known.get(query_id, _NO_SCORE) for query_id in queries.ids.tolist()]
        )

    def visit(self, candidates: ProjectedVectors) -> None:
        """Update the top-k matches with a batch of candidates."""
        for start in range(0, len(candidates.ids), _CANDIDATES_PER_CHUNK):
            norm_bounds = (
                self.queries.lengths
                * candidates.lengths[start]
                * (1 + _ROUNDING_TOLERANCE)
            )
            active = np.flatnonzero(norm_bounds >= self._to_reach)
            if not len(active):
                return
            chunk = slice(start, start + _CANDIDATES_PER_CHUNK)
            upper_bounds = self.queries.leading[active] @ candidates.leading[chunk].T
            upper_bounds += np.outer(
                self.queries.residuals[active], candidates.residuals[chunk]
            )
            rows, columns = np.nonzero(upper_bounds >= self._to_reach[active, None])
            self._admit(self._multiply_out(active[rows], candidates, start + columns))

    def found(self) -> pa.RecordBatch:
        """Return the top matches as a batch of `query_id`, `vec_id` and `score`."""
        columns = (
            self.queries.ids[self.best["query"]],
            self.best["vec_id"],
            self.best["score"],
        )
        return pa.record_batch(list(columns), _MATCHES_SCHEMA)

    def _multiply_out(
        self,
        query_idx: np.ndarray,
        candidates: ProjectedVectors,
        candidate_idx: np.ndarray,
    ) -> np.ndarray:
        matches = np.empty(len(query_idx), _MATCH_DTYPE)
        matches["query"], matches["vec_id"] = query_idx, candidates.ids[candidate_idx]
        chunk_size = max(_COMPONENTS_PER_CHUNK // candidates.exact.shape[1], 1)
        for start in range(0, len(query_idx), chunk_size):
            chunk = slice(start, start + chunk_size)
            left = self.queries.exact[query_idx[chunk]]
            right = candidates.exact[candidate_idx[chunk]]
            matches["score"][chunk] = np.einsum("ij,ij->i", left, right)
        self.multiplied += len(matches)
        return matches

    def _admit(self, matches: np.ndarray) -> None:
        is_not_self = matches["vec_id"] != self.queries.ids[matches["query"]]
        eligible = matches[
            is_not_self & (matches["score"] >= self._to_reach[matches["query"]])
        ]
        if len(eligible):
            merged = np.append(self.best, eligible)
            merged = merged[
                np.lexsort((merged["vec_id"], -merged["score"], merged["query"]))
            ]
            ranks = np.arange(1, len(merged) + 1) - np.searchsorted(
                merged["query"], merged["query"]
            )
            self.best, kth_matches = merged[ranks <= self.k], merged[ranks == self.k]
            self._to_reach[kth_matches["query"]] = kth_matches["score"]


def _search_query_block(
    block: DataFrame, tiers: list[DataFrame], axes: np.ndarray, k: int
) -> DataFrame:
    """Return the ranked top-k matches for one block of queries."""
    table = block.select("vec_id", "vector").toArrow().combine_chunks()
    queries = [
        ProjectedVectors.of(batch, axes)
        for batch in table.to_batches(_QUERIES_PER_CHUNK)
        if len(batch)
    ]
    top_k = block.sparkSession.createDataFrame(_MATCHES_SCHEMA.empty_table())
    thresholds = {}
    for tier in tiers:
        tier_matches = map_arrow_partitions(
            tier,
            partial(_search_partition, queries, thresholds, axes, k),
            _MATCHES_SCHEMA,
        )
        matches = tier_matches.union(top_k.drop("rank"))
        top_k = materialize(
            top_k_per_group(matches, ["query_id"], k, desc("score"), "vec_id")
        )
        thresholds = dict(
            top_k.filter(col("rank") == k).select("query_id", "score").collect()
        )
    return top_k


def _search_partition(
    queries: list[ProjectedVectors],
    known: dict[int, int],
    axes: np.ndarray,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    searches = [TopKSearch(chunk, k, known) for chunk in queries]
    for batch in batches:
        candidates = ProjectedVectors.of(batch, axes)
        for search in searches:
            search.visit(candidates)
    yield from (search.found() for search in searches)


def _stored(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Drop nulls, deduplicate by id, add the squared norm as `square`, and materialize.

    Returns the DataFrame, its row count and the maximum vector dimension.
    """
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    deduplicated = first_per_key(typed.dropna(), ["vec_id"], "vector")
    with_norms = deduplicated.withColumn("square", _squared_norm(col("vector")))
    shape = array(count("*"), coalesce(F.max(size("vector")), lit(0)))
    sorted_by_norm = with_norms.sortWithinPartitions(desc("square"))
    materialized, (row_count, dim) = materialize_with_metric(sorted_by_norm, shape)
    return materialized, row_count, dim


def _split_into_norm_tiers(vectors: DataFrame, row_count: int) -> list[DataFrame]:
    """Split vectors into tiers of geometrically increasing size, highest norms first."""
    num_splits = int(
        math.log(max(row_count / _CANDIDATES_PER_CHUNK, 1), _TIER_GROWTH_FACTOR)
    )
    quantiles = [
        1 - _TIER_GROWTH_FACTOR**-exponent for exponent in range(num_splits, 0, -1)
    ]
    bounds = (
        [math.inf, *vectors.approxQuantile("square", quantiles, 1e-4), -1]
        if quantiles
        else []
    )
    squared_norm = col("square")
    conditions = (
        (squared_norm <= high) & (squared_norm > low)
        for high, low in pairwise(bounds)
        if high > low
    )
    return [vectors.filter(condition) for condition in conditions] or [vectors]


def _compute_principal_axes(vectors: DataFrame, dim: int) -> np.ndarray:
    """Compute the right singular vectors that capture most of the energy, using the Gram matrix."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            matrix = _to_matrix(batch, dim).astype(float)
            gram += matrix.T @ matrix
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    partial_grams = map_arrow_partitions(
        vectors.select("vector"), compute_partial_gram, "cell long, value double"
    )
    cells = partial_grams.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(dim * dim)
    gram[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    axes, energies, _ = np.linalg.svd(gram.reshape(dim, dim))
    num_axes = 1 + np.searchsorted(
        np.cumsum(energies), _PRINCIPAL_ENERGY_RATIO * energies.sum()
    )
    return axes[:, :num_axes]


def _squared_norm(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _to_matrix(batch: pa.RecordBatch, dim: int) -> np.ndarray:
    vectors = batch["vector"]
    matrix = np.zeros((len(vectors), dim), np.int64)
    mask = np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]
    matrix[mask] = vectors.flatten().to_numpy()
    return matrix
