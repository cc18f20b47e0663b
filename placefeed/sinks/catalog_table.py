"""Spark catalog table that SQL dashboards can query by name."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from placefeed.schema import TableLayout
from placefeed.sinks.ddl import validate_identifier, column_types


@dataclass(frozen=True)
class CatalogTable:
    """An external Parquet table stored under `folder`, in a dedicated database.

    Spark enforces VARCHAR lengths on insert but does not support primary keys, so callers must
    deduplicate by key before loading.
    """

    spark: SparkSession
    database: str
    name: str
    folder: str
    layout: TableLayout

    @property
    def full_name(self) -> str:
        return f"{validate_identifier(self.database)}.{validate_identifier(self.name)}"

    def recreate(self, df: DataFrame | None = None) -> None:
        """Drop and recreate the table and its database, then load `df` if given.

        The new table uses a new location, and the old files are left in place. The drop does not
        cascade: if the database contains other tables, `ValueError` is raised before any change.
        """
        full_name = self.full_name
        self._refuse_shared_database()
        location = f"{self.folder}/{self.database}-{uuid.uuid4().hex}".replace(
            "'", r"\'"
        )
        columns = ", ".join(
            f"`{name}` {dtype}" for name, dtype in column_types(self.layout).items()
        )
        for statement in (
            f"DROP TABLE IF EXISTS {full_name}",
            f"DROP DATABASE IF EXISTS {self.database}",
            f"CREATE DATABASE {self.database} LOCATION '{location}/database'",
            f"CREATE TABLE {full_name} ({columns}) USING parquet LOCATION '{location}/table'",
        ):
            self.spark.sql(statement)
        if df is not None:
            df.select(*self.layout.columns).write.insertInto(full_name)

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self.spark.table(self.full_name)

    def _refuse_shared_database(self) -> None:
        if not self.spark.catalog.databaseExists(self.database):
            return
        tables_df = self.spark.sql(f"SHOW TABLES IN {self.database}").filter(
            "NOT isTemporary"
        )
        other_tables = {row.tableName.lower() for row in tables_df.collect()} - {
            self.name.lower()
        }
        if other_tables:
            raise ValueError(
                f"database {self.database} also holds {', '.join(sorted(other_tables))}"
            )
