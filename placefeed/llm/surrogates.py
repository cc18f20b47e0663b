"""Pseudonymize personal data with keyed surrogates using only built-in Spark functions.

A surrogate is derived from a keyed hash of the entity, so it is consistent across all mentions in
the corpus. The first pass checks every entity's candidate and retries those that collide with a
real value or another entity's surrogate. Only these few retries are joined back to the documents
for the second pass. Intermediate data contains keyed hashes and templates, never a real value.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    row_number,
    sha2,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

from placefeed.functions.common import with_optimizer_barrier
from placefeed.llm.frames import (
    let,
    join_skewed,
    row_key,
    unique_column_name,
    with_struct_fields,
)
from placefeed.llm.person_names import FEMALE, MALE
from placefeed.llm.personal_data import scan_text
from placefeed.llm.surrogate_formats import (
    canonicalize,
    generate_surrogate,
    restore_formatting,
    build_template,
)
from placefeed.operators.skew import salt
from placefeed.storage import materialize, materialize_with_metric

_FINGERPRINT_DIGITS = 32


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace names, addresses, numbers and secrets in `text`, and add a `surrogates` column.

    Each entry holds the entity's `kind` and the `surrogate` written to the text, which preserves
    the original's type, script, format and, for names, gender. Within a run, entities map
    one-to-one to surrogates and no surrogate equals a detected value, except that a given name may
    match another person's. If a format has no unused values left, the surrogate is longer. Without
    the secret `key`, surrogates cannot be traced back to the originals.

    Requires a `doc_id` column, which may contain nulls or duplicates. Null text and text without
    entities are returned unchanged, with an empty `surrogates` array.
    """
    return _apply_surrogates(docs, key, lambda result: result)


def with_surrogate_texts(docs: DataFrame, key: str) -> DataFrame:
    """Rewrite `text` as `replace_personal_data` does, without adding or changing other columns."""
    return _apply_surrogates(
        docs, key, lambda result: struct(result["text"].alias("text"))
    )


def _apply_surrogates(
    docs: DataFrame, key: str, select_fields: Callable[[Column], Column]
) -> DataFrame:
    scanned = docs.select(
        row_key().alias("row_key"), scan_text(col("text")).alias("scan")
    )
    raw_mentions = scanned.select("row_key", inline_outer("scan.mentions")).filter(
        isnotnull("kind")
    )
    identity = _identify_entity(col("kind"), col("value"), key)
    mentions = materialize(
        with_struct_fields(raw_mentions, identity).drop("lead", "value").distinct()
    )

    row_entities = mentions.select("row_key", "entity", salt("row_key"))
    attempts = map_from_entries(collect_list(struct("entity", "attempt")))
    retries = (
        join_skewed(row_entities, _resolve_collisions(mentions, key), "entity")
        .groupBy("row_key")
        .agg(attempts)
    )
    row_key_col = unique_column_name(docs, "row")
    retries_col = unique_column_name(docs, "redraws")
    joined = docs.join(
        materialize(retries.toDF(row_key_col, retries_col)),
        row_key() == col(row_key_col),
        "left",
    )
    replaced = let(
        scan_text(col("text")), lambda scan: _rewrite_text(scan, col(retries_col), key)
    )
    return with_struct_fields(joined, select_fields(replaced)).drop(
        row_key_col, retries_col
    )


def _fingerprint(value: Column, key: str) -> Column:
    """Return a keyed hash of `value`, truncated to prevent length extension attacks."""
    return substring(sha2(concat(lit(f"{key}\n"), value), 256), 1, _FINGERPRINT_DIGITS)


def _identify_entity(kind: Column, value: Column, key: str) -> Column:
    """Return a struct of a mention's `entity` hash, value-only `fingerprint` and `template`."""

    def build_identity(canonical: Column) -> Column:
        return struct(
            _fingerprint(concat_ws("\n", kind, canonical), key).alias("entity"),
            _fingerprint(canonical, key).alias("fingerprint"),
            build_template(kind, canonical).alias("template"),
        )

    return let(canonicalize(kind, value), build_identity)


def _resolve_collisions(mentions: DataFrame, key: str) -> DataFrame:
    """Return the first collision-free `attempt` for each `entity` whose initial candidate collides.

    If several entities generate the same unused value, the smallest `entity` keeps it and the
    others retry.
    """
    columns = ["entity", "kind", "fingerprint", "template"]
    pending = mentions.select(columns).distinct()
    identifying_mentions = mentions.filter(~col("kind").isin(FEMALE, MALE))
    reserved = identifying_mentions.select(col("fingerprint").alias("claim"))
    surrogate = generate_surrogate(
        col("kind"), col("template"), col("entity"), col("attempt")
    )
    matches_original = col("claim") == col("fingerprint")
    is_first = row_number().over(Window.partitionBy("claim").orderBy("entity")) == 1
    resolved = []
    for attempt in count():
        candidates = pending.withColumn("attempt", lit(attempt))
        candidates = candidates.withColumn(
            "claim", with_optimizer_barrier(_fingerprint(surrogate, key))
        )
        joined = candidates.join(
            reserved.distinct().withColumn("taken", lit(True)), "claim", "left"
        )
        flagged = joined.withColumn(
            "won", isnull("taken") & ~matches_original & is_first
        )
        results, n_collisions = materialize_with_metric(flagged, count_if(~col("won")))
        resolved.append(
            results.filter("won AND attempt > 0").select("entity", "attempt")
        )
        if not n_collisions:
            return reduce(DataFrame.union, resolved)
        reserved = reserved.union(results.filter("won").select("claim"))
        pending = results.filter("NOT won").select(columns)


def _rewrite_text(scan: Column, retries: Column, key: str) -> Column:
    def replace_mention(mention: Column) -> Column:
        kind, value = mention["kind"], mention["value"]

        def generate(identity: Column) -> Column:
            attempt = coalesce(try_element_at(retries, identity["entity"]), lit(0))
            return let(
                attempt,
                lambda n: generate_surrogate(
                    kind, identity["template"], identity["entity"], n
                ),
            )

        formatted = let(
            let(_identify_entity(kind, value, key), generate),
            lambda new: restore_formatting(kind, value, new),
        )
        replacement = when(isnull(kind), value).otherwise(formatted)
        return struct(kind.alias("kind"), replacement.alias("surrogate"))

    def build_result(surrogates: Column) -> Column:
        def append_if_not_null(left: Column, right: Column) -> Column:
            return concat(left, coalesce(right, lit("")))

        replacements = zip_with(
            scan["mentions"]["lead"], surrogates["surrogate"], append_if_not_null
        )
        entity_surrogates = F.filter(surrogates, lambda entry: isnotnull(entry["kind"]))
        return struct(
            array_join(
                zip_with(scan["gaps"], replacements, append_if_not_null), ""
            ).alias("text"),
            coalesce(entity_surrogates, array()).alias("surrogates"),
        )

    return let(transform(scan["mentions"], replace_mention), build_result)
