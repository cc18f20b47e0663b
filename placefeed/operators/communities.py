"""Community detection using a parallel variant of the Louvain method (Blondel et al., 2008).

Nodes move to the neighbouring community with the highest modularity gain. Each community is then
contracted to one node and the process repeats. Unlike label propagation, modularity discounts edges
to large communities, so a widely mentioned account does not absorb the whole graph.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when, xxhash64

from placefeed.operators.graphs import relabel
from placefeed.storage import materialize_with_metric, settings_where_unset

# A materialized sweep no longer needs its shuffle files, which by default remain until GC runs.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def find_communities(edges: DataFrame, min_gain: float = 1e-3) -> DataFrame:
    """Assign a `community` to each `node`, given weighted edges in both directions.

    Each level moves nodes until a full pass improves modularity by less than `min_gain`. The
    algorithm stops at the first level that gains less than that, and discards it if modularity
    decreased. The edges are read in every sweep, so they should be materialized.
    """
    degrees = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    nodes, total_weight = materialize_with_metric(degrees, F.sum("degree"))
    membership = nodes.select("node", col("node").alias("community"))
    if not total_weight:
        return membership

    modularity = -1.0
    for level in count():
        assignments = _run_local_moves(nodes, edges, total_weight, level, min_gain)
        mapping = _with_shuffle_join_hint(assignments.select("node", "community"))
        nodes, expected_intra_fraction = materialize_with_metric(
            assignments.groupBy(col("community").alias("node")).agg(
                F.sum("degree").alias("degree")
            ),
            F.sum(F.pow(col("degree") / total_weight, 2)),
        )
        edges, cut_weight = materialize_with_metric(
            _inter_community_edges(edges, mapping), F.sum("weight")
        )
        gain = (
            1 - (cut_weight or 0) / total_weight - expected_intra_fraction - modularity
        )
        if gain > 0:
            membership = relabel(membership, mapping, "community")
            modularity = modularity + gain
        if gain < min_gain or not cut_weight:
            return membership


def _run_local_moves(
    nodes: DataFrame, edges: DataFrame, total_weight: int, level: int, min_gain: float
) -> DataFrame:
    """Start from singleton communities and move nodes until the gain falls below `min_gain`."""
    best_assignments = assignments = nodes.withColumn("community", col("node"))
    best_score = previous_score = -math.inf
    for sweep in count():
        with settings_where_unset(edges.sparkSession, _SHUFFLE_CLEANUP_CONF):
            moves, score = materialize_with_metric(
                _find_best_moves(assignments, edges, total_weight),
                F.sum("benefit") / total_weight,
            )
        if score > best_score:
            best_assignments, best_score = assignments, score
        if sweep % 2 == 0:
            if score - previous_score < min_gain:
                return best_assignments
            previous_score = score
        community = when(_is_active_in_sweep(level, sweep), col("choice")).otherwise(
            col("current")
        )
        assignments = moves.select("node", "degree", community.alias("community"))


def _is_active_in_sweep(level: int, sweep: int) -> Column:
    """Activate each node in one of every two sweeps, so neighbours do not swap indefinitely."""
    return pmod(xxhash64("node", lit(level), lit(sweep // 2)), 2) == sweep % 2


def _find_best_moves(
    assignments: DataFrame, edges: DataFrame, total_weight: int
) -> DataFrame:
    """Return each node's `current` community, its `benefit` there, and its best move as `choice`.

    The benefits sum to modularity up to a constant. Ties favour the current community.
    """
    targets = assignments.select(col("node").alias("target"), "community")
    neighbours = edges.join(_with_shuffle_join_hint(targets), "target")
    weights = (
        assignments.select("node", "community", lit(0).alias("weight"))
        .union(neighbours.select("source", "community", "weight"))
        .groupBy("node", "community")
        .agg(F.sum("weight").alias("weight"))
    )
    # Spark splits a skewed join key only if neither side comes directly from an aggregate.
    volumes = (
        assignments.groupBy("community")
        .agg(F.sum("degree").alias("volume"))
        .hint("rebalance")
    )
    nodes = assignments.toDF("node", "degree", "current")
    candidates = weights.join(_with_shuffle_join_hint(volumes), "community").join(
        _with_shuffle_join_hint(nodes), "node"
    )

    is_current = col("community") == col("current")
    volume_without_node = col("volume") - when(is_current, col("degree")).otherwise(0)
    benefit = col("weight") - col("degree") * (volume_without_node / total_weight)
    best_move = F.max(
        struct(benefit.alias("benefit"), is_current.alias("stays"), "community")
    )
    return candidates.groupBy("node", "degree", "current").agg(
        F.max(when(is_current, benefit)).alias("benefit"),
        best_move["community"].alias("choice"),
    )


def _inter_community_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Aggregate edge weights between different communities."""
    cut_edges = relabel(edges, mapping, "source", "target").filter("source != target")
    return cut_edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def _with_shuffle_join_hint(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a table with one row per key, so neither side is broadcast.

    Spark broadcasts tables that are small on disk, which collects them on the driver. These
    tables grow with the graph and change in every sweep, so they would be collected repeatedly.
    """
    return lookup.hint("shuffle_hash")
