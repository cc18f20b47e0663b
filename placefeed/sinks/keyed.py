"""Interface for tables that store one row per key."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame

from placefeed.schema import TableLayout


class KeyedTable(Protocol):
    """A table with one row per key, whose row changes are atomic and idempotent.

    These guarantees make it safe to replay a micro-batch. Rows passed to a single call must have
    unique keys.
    """

    layout: TableLayout

    def read(self) -> DataFrame:
        """Read the current rows."""

    def create(self) -> None:
        """Create an empty table if it does not exist."""

    def recreate(self, df: DataFrame | None = None) -> None:
        """Drop the table if it exists, recreate it and load `df` if given."""

    def upsert(self, df: DataFrame) -> None:
        """Insert `df`, fully replacing rows with the same key. Deleted keys are skipped."""

    def insert_earliest(self, df: DataFrame) -> None:
        """Insert `df`, using its `position` column to keep the earliest row for each key.

        An existing row is replaced only if this method inserted it from a later position.
        Bulk-loaded and upserted rows are preserved, and deleted keys stay deleted. The result is
        therefore independent of batch boundaries.
        """

    def delete(self, keys_df: DataFrame) -> None:
        """Delete rows by key and prevent their reinsertion until the table is recreated."""
