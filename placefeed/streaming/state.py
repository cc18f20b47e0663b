"""Stateful streaming operators that keep per-key state across micro-batches.

Spark does no map-side combine before shuffling rows to their key's state. Every operator here first
pre-aggregates its input within each Arrow batch, so that a hot key does not overload one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    current_timestamp,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType

from placefeed.schema import LONG, fields_of, struct_type

Summarize = Callable[[list[tuple]], list[tuple]]

# Micro-batch size also scales with core count, so a bucket holds about 1 MB of the input files.
_BUCKETS_PER_CORE = 256


def deduplicate_posts(posts: DataFrame, horizon: str | None = None) -> DataFrame:
    """Deduplicate a stream by `id`, across batches and restarts.

    By default every id stays in state indefinitely and late posts are never dropped. A `horizon`
    such as `"3 days"` bounds the state instead: it sets a watermark on `event_time`, and posts
    older than the watermark are dropped.
    """
    partially_deduplicated = _deduplicate_within_batches(posts, "id")
    if horizon is None:
        return partially_deduplicated.dropDuplicates(["id"])
    return partially_deduplicated.withWatermark(
        "event_time", horizon
    ).dropDuplicatesWithinWatermark(["id"])


def deduplicate_keep_first(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by numeric `key`, keeping the first row by `order_by` in the key's first batch.

    `dropDuplicates` tracks seen keys but keeps an arbitrary row within a micro-batch, and a stream
    cannot be sorted. The first rows are therefore selected beforehand, one hash bucket at a time.
    """
    num_buckets = _BUCKETS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    groups = _deduplicate_within_batches(df, key, order_by).groupBy(
        pmod(xxhash64(key), num_buckets)
    )
    return groups.applyInArrow(
        _make_arrow_deduplicator(key, order_by), df.schema
    ).dropDuplicates([key])


def emit_summary_changes(
    df: DataFrame,
    key: str,
    summarize: Summarize,
    to_output: Summarize = list,
    keys_recur: bool = True,
) -> DataFrame:
    """Maintain a compact summary of each key's rows, and emit a changelog of its output.

    All non-key columns must be non-null integers. `summarize` reduces tuples of them to a few of
    the same shape, and must give the same result whether or not some were pre-aggregated.
    `to_output` maps a summary to output tuples. Added tuples are emitted with `sign` 1 and retracted
    ones with `sign` -1, so downstream sums stay correct with late or out-of-order data.

    Updating a stored summary costs one pandas call per key. With `keys_recur=False`, a built-in
    aggregate instead collects the partial summary from each Arrow batch containing the key, and
    those are merged for many keys in one call. This suits keys that rarely recur, such as post
    ids, and requires the `update` output mode.
    """
    value_cols = [name for name in df.columns if name != key]
    typed_df = df.select(key, *(col(name).cast("long") for name in value_cols))
    input_schema = struct_type(**fields_of(typed_df.schema))
    output_schema = struct_type(**fields_of(input_schema), sign=LONG)
    output_cols = pd.Index(output_schema.names)

    def pre_aggregate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            groups: dict[object, list[tuple]] = {}
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                groups.setdefault(row[0], []).append(row[1:])
            summary_rows = [
                (group_key, *row)
                for group_key, group in groups.items()
                for row in summarize(group)
            ]
            yield pa.record_batch(list(zip(*summary_rows)), schema=batch.schema)

    def diff_summaries(
        group_key: object, before: list[tuple], after: list[tuple]
    ) -> list[tuple]:
        old = set(to_output(before))
        new = set(to_output(after))
        return [(group_key, *row, 1 if row in new else -1) for row in old ^ new]

    def update_state(
        group_key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        before = after = list(map(tuple, state.get[0])) if state.exists else []
        for pdf in pdfs:
            after = summarize(
                after + [tuple(row.tolist()) for _, row in pdf.to_numpy()]
            )
        if after != before:
            state.update((list(map(list, after)),))
            if changes := diff_summaries(*group_key, before, after):
                yield pd.DataFrame(
                    np.array(changes, dtype=object), columns=output_cols, dtype=object
                )

    def compute_changes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            changes = []
            for group_key, prev_values, new_values in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                before = summarize(list(map(tuple, prev_values))) if prev_values else []
                changes += diff_summaries(
                    group_key, before, summarize(before + list(map(tuple, new_values)))
                )
            if changes:
                yield pa.record_batch(
                    list(zip(*changes)), schema=to_arrow_schema(output_schema)
                )

    # For each key, pandas' per-column overhead far exceeds the cost of the values. So pack the input
    # into one array column, and return the changes as a single block that needs no dtype inference.
    pre_aggregated = typed_df.mapInArrow(pre_aggregate, input_schema).select(
        key, array(*value_cols).alias("_values")
    )
    if not keys_recur:
        return _previous_and_new_values(pre_aggregated, key, col("_values")).mapInArrow(
            compute_changes, output_schema
        )
    state_schema = struct_type(summary=ArrayType(ArrayType(LONG)))
    return pre_aggregated.groupBy(key).applyInPandasWithState(
        update_state, output_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


def _previous_and_new_values(df: DataFrame, key: str, value: Column) -> DataFrame:
    """Return the previous (`earlier`) and new (`arrived`) values for each key in a micro-batch."""
    # In a stream this is the micro-batch start time, which is restored from the checkpoint on replay.
    batch_time = current_timestamp()
    entries = df.select(
        key, struct(batch_time.alias("batch"), value.alias("value")).alias("entry")
    )
    collected = entries.groupBy(key).agg(collect_list("entry").alias("entries"))
    return collected.select(
        key,
        F.filter("entries", lambda entry: entry["batch"] != batch_time)["value"].alias(
            "earlier"
        ),
        F.filter("entries", lambda entry: entry["batch"] == batch_time)["value"].alias(
            "arrived"
        ),
    )


def _deduplicate_within_batches(
    df: DataFrame, key: str, order_by: Sequence[str] = ()
) -> DataFrame:
    deduplicate = _make_arrow_deduplicator(key, order_by)

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from deduplicate(pa.Table.from_batches([batch])).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def _make_arrow_deduplicator(
    key: str, order_by: Sequence[str]
) -> Callable[[pa.Table], pa.Table]:
    def deduplicate(table: pa.Table) -> pa.Table:
        ordered = (
            table.sort_by([(name, "ascending") for name in order_by])
            if order_by
            else table
        )
        _, first_indices = np.unique(ordered.column(key).to_numpy(), return_index=True)
        return ordered.take(first_indices)

    return deduplicate
