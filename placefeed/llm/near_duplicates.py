"""Near-duplicate document clustering using MinHash LSH banding and odd sketches.

Documents with identical shingle sets are deduplicated first. The rest are assigned to one bucket
per band. Odd sketches filter out clearly dissimilar candidate pairs, and the remaining pairs are
verified against their full shingle sets. Only connectivity matters, so this runs in two passes:

1. Compare each document with the leader (minimum id) of each of its buckets. This takes linear
   work and connects nearly all of a large near-duplicate cluster.
2. Compare every pair in a bucket that is not yet connected. No edge is lost, and large buckets are
   split into tiles that are distributed across tasks.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from placefeed.llm.batches import map_arrow_partitions, make_row_udf
from placefeed.llm.frames import broadcast_if_small, with_struct_fields
from placefeed.llm.minhash import MinHasher
from placefeed.llm.tiles import (
    BOTH,
    LEFT,
    LINKS_SCHEMA,
    RIGHT,
    TILE_MEMBERS_SCHEMA,
    TILE_KEY_COLUMNS,
    link_tiles,
    screen_tiles,
)
from placefeed.operators.graphs import connected_components
from placefeed.operators.ranking import first_per_key
from placefeed.operators.skew import explode_salts, relabel_salted, salt, salt_bitmask
from placefeed.sinks.ddl import quoted
from placefeed.storage import materialize

# Approximate number of shingles per side of a tile. Each document adds a fixed overhead to its
# shingle count, which also bounds the number of pairs.
_BLOCK_SHINGLES = 500_000
_DOCUMENT_SHINGLES = 1000
# Each extra block replicates only the leader, so leader blocks can be small.
_LEADER_BLOCK_SHARE = 0.1
_SIGNATURE_SCHEMA = "n_shingles long, digest binary, buckets array<long>, sketch binary"


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold_percent: int = 80,
    false_negative_rate: float = 1e-6,
    block_shingles: int = _BLOCK_SHINGLES,
) -> DataFrame:
    """Return each `doc_id` with `n_shingles`, `component_id` (its cluster's minimum id) and `kept`.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    `threshold_percent`. Words are split on ASCII whitespace, with A-Z lowercased. There are no
    false positives, and a pair exactly at the threshold is missed with a probability of about
    `false_negative_rate`.

    A null or blank text forms a singleton cluster. Rows that share an id count as one document,
    represented by the text with the lowest hash. Rows with a null id are ignored.
    """
    hasher = MinHasher(shingle_words, threshold_percent, false_negative_rate)
    texts = docs.where(isnotnull("doc_id")).select(col("doc_id").cast("long"), "text")
    signatures = _compute_signatures(texts, hasher)
    non_empty = signatures.where("n_shingles > 0")
    digest_groups = materialize(
        non_empty.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), salt_bitmask())
    )
    members = _get_bucket_members(first_per_key(non_empty, ["digest"], "doc_id"))
    candidate_ids = broadcast_if_small(members.select("doc_id").distinct())
    sketches = signatures.join(candidate_ids, "doc_id", "left_semi").select(
        "doc_id", "n_shingles", "sketch"
    )
    candidate_texts = materialize(
        _deduplicate_by_id(texts.join(candidate_ids, "doc_id", "left_semi"))
    )

    def find_edges(tile_members: DataFrame) -> DataFrame:
        return _verify_candidate_pairs(tile_members, sketches, candidate_texts, hasher)

    initial_components = _compute_components(
        find_edges(_assign_leader_tiles(members, block_shingles))
    )
    remaining_tiles = _assign_cross_component_tiles(
        _with_component(members, initial_components), block_shingles
    )
    merges = _compute_components(find_edges(remaining_tiles))
    final_components = relabel_salted(initial_components, merges, "component").union(
        merges
    )
    clusters = explode_salts(_with_component(digest_groups, final_components)).select(
        "digest", "salt", "component"
    )
    component = coalesce("component", "doc_id")
    return signatures.join(clusters, ["digest", "salt"], "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (col("doc_id") == component).alias("kept"),
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold_percent: int = 80
) -> DataFrame:
    """Deduplicate `docs`, keeping one row per cluster found by `group_near_duplicates`.

    Rows that share an id are reduced to one. All rows with a null id are kept.
    """
    clusters = group_near_duplicates(docs, shingle_words, threshold_percent)
    dropped_ids = broadcast_if_small(clusters.where(~col("kept")).select("doc_id"))
    id_counts = docs.groupBy("doc_id").agg(count("doc_id").alias("rows"))
    duplicate_ids = broadcast_if_small(id_counts.where("rows > 1").select("doc_id"))
    retained_docs = docs.join(dropped_ids, "doc_id", "left_anti")
    deduplicated_docs = _deduplicate_by_id(
        retained_docs.join(duplicate_ids, "doc_id", "left_semi")
    )
    unique_docs = retained_docs.join(duplicate_ids, "doc_id", "left_anti")
    return unique_docs.union(deduplicated_docs).select(*map(quoted, docs.columns))


def _compute_signatures(texts: DataFrame, hasher: MinHasher) -> DataFrame:
    signature = make_row_udf(hasher.sign, _SIGNATURE_SCHEMA)(col("text").cast("binary"))
    signatures = with_struct_fields(texts, signature).withColumn(
        "text", xxhash64("text")
    )
    deduplicated = first_per_key(signatures, ["doc_id"], "text").drop("text")
    return materialize(deduplicated.select("*", salt("doc_id")))


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    rows = docs.select("doc_id", struct("*").alias("row"))
    sort_keys = xxhash64("row.text"), xxhash64(col("row").cast("string"))
    return first_per_key(rows, ["doc_id"], *sort_keys).select("row.*")


def _get_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return the members of each multi-document `bucket`, with their `weight` and its `leader`."""
    weight = (col("n_shingles") + _DOCUMENT_SHINGLES).alias("weight")
    banded = signatures.select(
        explode("buckets").alias("bucket"), "doc_id", "salt", weight
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("members"), salt_bitmask()
    )
    shared_buckets = explode_salts(buckets.where("members > 1").drop("members"))
    return materialize(banded.join(shared_buckets, ["bucket", "salt"]))


def _assign_leader_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles that pair one leader (left) with a block of its buckets' followers (right)."""
    followers = members.where("doc_id != leader").drop("bucket").distinct()
    num_blocks = ceil(F.sum("weight") / (_LEADER_BLOCK_SHARE * block_shingles))
    leaders = followers.groupBy("leader").agg(
        num_blocks.alias("blocks"), salt_bitmask()
    )
    with_block_counts = followers.join(explode_salts(leaders), ["leader", "salt"])
    pair = array(_tile_member(LEFT, "leader"), _tile_member(RIGHT, "doc_id"))
    tile_members = with_block_counts.select(
        col("leader").alias("bucket"),
        lit(0).alias("left_block"),
        pmod(xxhash64("doc_id"), "blocks").alias("right_block"),
        inline(pair),
    )
    return tile_members.distinct().withColumn("component", col("doc_id"))


def _tile_member(side: int, id_column: str) -> Column:
    return struct(lit(side).alias("side"), col(id_column).alias("doc_id"))


def _assign_cross_component_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles covering every pair of bucket members that are in different components.

    A bucket's largest component is its core. Non-core blocks are numbered first, and each is
    paired with itself and all later blocks. Core blocks are never paired with each other.
    """
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight"), salt_bitmask()
    )
    buckets = component_weights.groupBy("bucket").agg(
        F.max(struct("weight", "component"))["component"].alias("core"),
        ceil(F.max("weight") / block_shingles).alias("core_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias(
            "other_blocks"
        ),
        bit_or("salts").alias("salts"),
    )
    candidates = members.join(
        explode_salts(buckets.where("other_blocks > 0")), ["bucket", "salt"]
    )
    in_core = col("component") == col("core")
    other_blocks = col("other_blocks")
    id_hash = xxhash64("doc_id")
    block = when(in_core, other_blocks + pmod(id_hash, "core_blocks")).otherwise(
        pmod(id_hash, other_blocks)
    )
    num_paired_blocks = when(in_core, other_blocks).otherwise(
        other_blocks + col("core_blocks")
    )
    block_pairs = candidates.select(
        "bucket",
        "doc_id",
        "component",
        block.alias("own"),
        explode(sequence(lit(0), num_paired_blocks - 1)).alias("met"),
    )
    side = when(expr("own < met"), LEFT).when(expr("own > met"), RIGHT).otherwise(BOTH)
    return block_pairs.withColumns(
        {
            "left_block": least("own", "met"),
            "right_block": greatest("own", "met"),
            "side": side,
        }
    )


def _verify_candidate_pairs(
    tile_members: DataFrame, sketches: DataFrame, texts: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Prefilter tile members by sketch, then fetch and compare the texts of those that pass."""

    def partition_by_tile(df: DataFrame, *extra_columns: Column) -> DataFrame:
        columns = [
            col(field.name).cast(field.dataType)
            for field in from_arrow_schema(TILE_MEMBERS_SCHEMA)
        ]
        return (
            df.select(*columns, *extra_columns)
            .repartition(*TILE_KEY_COLUMNS)
            .sortWithinPartitions(*TILE_KEY_COLUMNS, "side")
        )

    screen_fn = partial(screen_tiles, hasher)
    link_fn = partial(link_tiles, hasher)
    candidates = map_arrow_partitions(
        partition_by_tile(tile_members.join(sketches, "doc_id")),
        screen_fn,
        TILE_MEMBERS_SCHEMA,
    )
    with_texts = partition_by_tile(
        candidates.join(texts, "doc_id"), col("text").cast("binary")
    )
    return map_arrow_partitions(with_texts, link_fn, LINKS_SCHEMA)


def _compute_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges).toDF("doc_id", "component")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))
