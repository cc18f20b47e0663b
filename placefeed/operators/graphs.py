"""Iterative graph algorithms on edge tables.

Each iteration is materialized to shared storage, so lineage stays short and a lost executor costs
at most one iteration. The convergence metric is computed during that write.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from placefeed.functions.common import max_by_weight
from placefeed.operators.skew import relabel_salted
from placefeed.storage import cached, materialize, materialize_with_metric

# Split a node's outgoing edges into blocks of about this size to avoid skew from high-degree nodes.
_EDGES_PER_BLOCK = 100_000
_JUMPS_PER_STEP = 3
_BROADCAST_THRESHOLD_BYTES = 32 << 20
# Per-entry overhead of a broadcast mapping, excluding its values.
_ENTRY_BYTES = 48


def find_roots(links: DataFrame) -> DataFrame:
    """Find the `root` and `depth` of each `node` in a forest, given its link to a `parent`.

    A root is a parent with no link of its own, and has no output row. Pointer jumping reuses the
    paths already resolved for ancestors, so the iteration count is logarithmic in the depth.
    """
    pending_paths = materialize(
        links.select(
            "node",
            col("parent").alias("root"),
            lit(1).cast("long").alias("depth"),
            lit(False).alias("ended"),
        )
    )
    resolved_paths = pending_paths.limit(0)
    while True:
        next_hops = resolved_paths.union(pending_paths).toDF(
            "root", "next_root", "further", "next_ended"
        )
        paths = pending_paths
        for _ in range(_JUMPS_PER_STEP):
            paths = paths.join(next_hops, "root", "left").select(
                "node",
                coalesce("next_root", "root").alias("root"),
                (col("depth") + coalesce("further", lit(0))).alias("depth"),
                coalesce("next_ended", lit(True)).alias("ended"),
            )
        paths, pending_count = materialize_with_metric(paths, count_if(~col("ended")))
        resolved_paths = resolved_paths.union(paths.filter("ended"))
        if not pending_count:
            return resolved_paths.drop("ended")
        pending_paths = paths.filter("NOT ended")


def connected_components(
    edges: DataFrame, broadcast_bytes: int = _BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Find the `component` of each `node`, given edges from `source` to `target`.

    A component is identified by its minimum node, which has no output row. Each iteration links
    every node to its minimum smaller neighbour and contracts the resulting trees to their roots.

    Joins with the trees are salted to avoid skew from a high-degree node or a giant component.
    Once the trees' estimated size is at most `broadcast_bytes` they are broadcast instead, which
    avoids reshuffling nodes assigned in earlier iterations. Nothing is broadcast if the session
    has disabled broadcast joins.
    """
    if edges.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        broadcast_bytes = 0
    membership = edges.toDF("node", "component").limit(0)
    ordered_endpoints = greatest("source", "target"), least("source", "target")
    while True:
        oriented_edges = (
            edges.filter("source != target")
            .select(*ordered_endpoints)
            .toDF("source", "target")
        )
        edges, edge_count = materialize_with_metric(
            oriented_edges.distinct(), count("*")
        )
        if not edge_count:
            return membership
        parent_links = (
            edges.groupBy("source").agg(F.min("target")).toDF("node", "parent")
        )
        forest, forest_bytes = materialize_with_metric(
            parent_links, _estimate_forest_bytes()
        )
        relabel_fn = (
            _relabel_broadcast if forest_bytes <= broadcast_bytes else relabel_salted
        )
        roots = _compress_paths(forest, relabel_fn)
        membership = materialize(
            relabel_fn(membership, roots, "component").union(roots)
        )
        edges = relabel_fn(edges, roots, "source", "target")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Add a PageRank `score` to each `node`, given edges with `source`, `target` and `weight`.

    A score is the node's incoming contributions (`received`) plus a uniform base. Scores sum to 1,
    so the base, including the mass of dangling nodes, is derived from the total received. Edges
    are partitioned once, and only scores are shuffled between iterations.
    """
    outgoing = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("out_weight"),
        ceil(count("*") / _EDGES_PER_BLOCK).alias("blocks"),
    )
    node_stats, node_count = materialize_with_metric(
        nodes.join(outgoing, "node", "left"), count("*")
    )

    base_score = 1 / max(node_count, 1)
    inflow = node_stats.select("node", "blocks", lit(0.0).alias("received")).limit(0)
    with cached(
        _transition_weights(edges, node_stats, damping), keep_partitioning=True
    ) as transitions:
        for _ in range(iterations if node_count else 0):
            inflow, total = materialize_with_metric(
                _propagate_scores(transitions, inflow, base_score), F.sum("received")
            )
            base_score = (1 - (total or 0)) / node_count
    scored = node_stats.join(inflow.drop("blocks"), "node", "left").fillna(
        {"received": 0.0}
    )
    return scored.select(*nodes.columns, (base_score + col("received")).alias("score"))


def propagate_labels(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` reachable from the labelled `seeds`, with its `label` and `step`.

    In each step, every unlabelled node takes the most frequent label among its labelled neighbours,
    with ties going to the smallest. Edges must be given in both directions. Neighbours are then
    labelled at most one step apart, so each step only needs to check the previous two layers.
    """
    layers = [materialize(seeds.select("node", "label", lit(0).alias("step")))]
    seed_nodes = layers[0].select(col("node").alias("target"))
    edges = materialize(edges.join(seed_nodes, "target", "left_anti"))
    while True:
        frontier = (
            edges.join(
                layers[-1].select(col("node").alias("source"), "label"), "source"
            )
            .groupBy(col("target").alias("node"), "label")
            .count()
            .groupBy("node")
            .agg(
                max_by_weight("label", "count").alias("label"),
                lit(len(layers)).alias("step"),
            )
            .join(_union_all(layers[-2:]), "node", "left_anti")
        )
        layer, layer_size = materialize_with_metric(frontier, count("*"))
        if not layer_size:
            return _union_all(layers)
        layers.append(layer)


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Make edges undirected by emitting each pair in both directions with the summed weight."""
    forward = edges.select("source", "target", "weight")
    backward = edges.select("target", "source", "weight")
    return (
        forward.union(backward)
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )


def relabel(rows: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    """Replace values in `columns` using an (old, new) mapping table, keeping unmapped values."""
    for column in columns:
        mapped = rows.join(mapping.toDF(column, "_new"), column, "left")
        rows = mapped.withColumn(column, coalesce("_new", column)).select(*rows.columns)
    return rows


def _relabel_broadcast(rows: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    return relabel(rows, broadcast(mapping), *columns)


def _estimate_forest_bytes() -> Column:
    """Build an aggregate that bounds a forest's size in bytes, even after parents are reassigned."""
    node_bytes, parent_bytes = (
        octet_length(col(name).cast("string")) for name in ("node", "parent")
    )
    return F.sum(node_bytes) + count("*") * (F.max(parent_bytes) + _ENTRY_BYTES)


def _compress_paths(
    links: DataFrame, relabel_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Replace each `node`'s `parent` with its root. Every iteration halves the forest's depth."""
    while True:
        updated = relabel_fn(links.withColumn("before", col("parent")), links, "parent")
        updated, changed_count = materialize_with_metric(
            updated, count_if(expr("parent != before"))
        )
        if not changed_count:
            return links
        links = updated.drop("before")


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _transition_weights(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Compute each edge's damped transition probability (`share`), partitioned by source and block."""
    sources = nodes.select(col("node").alias("source"), "out_weight", "blocks")
    transitions = edges.join(sources, "source").select(
        "source",
        pmod(xxhash64("target"), "blocks").alias("block"),
        col("target").alias("node"),
        (damping * col("weight") / col("out_weight")).alias("share"),
    )
    materialized = materialize(transitions.join(nodes.select("node", "blocks"), "node"))
    return materialized.repartition("source", "block").sortWithinPartitions(
        "source", "block"
    )


def _propagate_scores(
    transitions: DataFrame, inflow: DataFrame, base_score: float
) -> DataFrame:
    """Sum each node's incoming contributions, where a source's score is `base_score` plus `inflow`."""
    source_inflow = inflow.select(
        col("node").alias("source"),
        explode(sequence(lit(0), col("blocks") - 1)).alias("block"),
        "received",
    )
    contribution = coalesce("received", lit(0.0)) * col("share")
    return (
        transitions.join(source_inflow, ["source", "block"], "left")
        .groupBy("node", "blocks")
        .agg((base_score * F.sum("share") + F.sum(contribution)).alias("received"))
    )
