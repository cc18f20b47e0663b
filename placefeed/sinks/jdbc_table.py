"""Keyed table backed by a relational database.

A plain JDBC append commits per task, so a replayed micro-batch would violate the primary key.
Instead, executors write to `<table>_stage` in parallel, and a single database transaction merges
the staged rows into the target table. `<table>_origin` tracks the source position of each streamed
row, so the serving table contains only its declared columns.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from placefeed.operators.records import POSITION_FIELDS
from placefeed.schema import TableLayout
from placefeed.sinks.ddl import validate_identifier, column_types

# Sentinel position for deleted keys. It sorts before every record, so none can reinsert the row.
_TOMBSTONE_POSITION = (-(2**63) + 1, -1, -1)


@dataclass(frozen=True)
class DatabaseConfig:
    """JDBC connection, parallelism and batch size settings."""

    url: str
    driver_class: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 16
    rows_per_insert: int = 5000

    def credentials(self) -> dict[str, str]:
        """Return the user and password properties, omitting any that are unset."""
        properties = {"user": self.user, "password": self.password}
        return {name: value for name, value in properties.items() if value is not None}

    def options(self) -> dict[str, str]:
        """Return the options for Spark's JDBC source and sink."""
        return {
            "url": self.url,
            "driver": self.driver_class,
            "numPartitions": str(self.connections),
            "batchsize": str(self.rows_per_insert),
            "fetchsize": str(self.rows_per_insert),
            **self.credentials(),
        }

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[Any]:
        """Yield a JDBC connection, committing on success and rolling back on error."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.credentials().items():
            properties.setProperty(name, value)
        connection = getattr(spark._jvm, self.driver_class)().connect(
            self.url, properties
        )
        if connection is None:
            raise ValueError(f"{self.driver_class} does not accept the configured URL")
        with closing(connection):
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


class JdbcTable:
    """A `KeyedTable` with a single-column primary key, using SQL portable across most databases.

    Jobs that write to the same table concurrently must use different `stage` names.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: DatabaseConfig,
        name: str,
        layout: TableLayout,
        stage: str = "stage",
    ) -> None:
        self.spark = spark
        self.database = database
        self.name = validate_identifier(name)
        self.layout = layout
        self._stage = validate_identifier(f"{name}_{stage}")
        self._origin = f"{name}_origin"
        self._quote = (
            "`" if database.url.startswith(("jdbc:mysql", "jdbc:mariadb")) else '"'
        )
        # On Derby, string lengths are in UTF-16 code units and Spark stages strings as CLOBs.
        self._on_derby = database.url.startswith("jdbc:derby")
        self._types = column_types(
            layout, units_per_character=2 if self._on_derby else 1
        )
        (self._key_name,) = layout.key
        self._key = self._quoted(self._key_name)

    def read(self) -> DataFrame:
        """Read the current rows in parallel, partitioned by key range."""
        reader = self.spark.read.format("jdbc").options(
            dbtable=self.name,
            pushDownPredicate=not self._on_derby,
            **self.database.options(),
        )
        with self.database.transaction(self.spark) as connection:
            bounds = connection.createStatement().executeQuery(
                f"SELECT MIN({self._key}), MAX({self._key}) FROM {self.name}"
            )
            bounds.next()
            min_key = bounds.getString(1)
            max_key = bounds.getString(2)
        if min_key is not None:
            reader.options(
                partitionColumn=self._key_name, lowerBound=min_key, upperBound=max_key
            )
        return reader.load().select(*self.layout.columns)

    def create(self) -> None:
        """See `KeyedTable.create`. Rows in a pre-existing table are treated as bulk-loaded."""
        existing = self._existing()
        missing = (name for name in (self.name, self._origin) if name not in existing)
        self._execute(*map(self._declaration, missing))

    def recreate(self, df: DataFrame | None = None) -> None:
        """See `KeyedTable.recreate`. The database must already exist."""
        self._execute(*(f"DROP TABLE {name}" for name in self._existing()))
        self.create()
        if df is not None:
            self.upsert(df)

    def upsert(self, df: DataFrame) -> None:
        """See `KeyedTable.upsert`. Implemented as a delete and insert from the staging table."""
        self._fill_stage(df.select(*self.layout.columns))
        arrival_col = self._quoted(POSITION_FIELDS[0])
        tombstones_sql = f"SELECT {self._key} FROM {self._origin} WHERE {arrival_col} = {_TOMBSTONE_POSITION[0]}"
        prune_stage_sql = (
            f"DELETE FROM {self._stage} WHERE {self._key} IN ({tombstones_sql})"
        )
        self._execute(prune_stage_sql, *self._forget_staged_keys(), self._insert_rows())

    def insert_earliest(self, df: DataFrame) -> None:
        """See `KeyedTable.insert_earliest`. Drops superseded staged rows and upserts the rest."""
        self._fill_stage(df.select(*self.layout.columns, "position.*"))
        stage, key = self._stage, self._key
        target_match_sql = f"SELECT 1 FROM {self.name} t WHERE t.{key} = {stage}.{key}"
        origin_match_sql = (
            f"SELECT 1 FROM {self._origin} o WHERE o.{key} = {stage}.{key}"
        )
        prune_stage_sql = (
            f"DELETE FROM {stage} WHERE (EXISTS ({target_match_sql}) OR EXISTS ({origin_match_sql}))"
            f" AND NOT EXISTS ({origin_match_sql} AND {self._staged_is_earlier(POSITION_FIELDS)})"
        )
        self._execute(
            prune_stage_sql,
            *self._forget_staged_keys(),
            self._insert_rows(),
            self._insert_origins(self._quoted(*POSITION_FIELDS)),
        )

    def delete(self, keys_df: DataFrame) -> None:
        """See `KeyedTable.delete`. Tombstones in the origin table prevent reinsertion."""
        self._fill_stage(keys_df.select(self._key_name))
        tombstone_values = ", ".join(map(str, _TOMBSTONE_POSITION))
        self._execute(
            *self._forget_staged_keys(), self._insert_origins(tombstone_values)
        )

    def _fill_stage(self, df: DataFrame) -> None:
        writer = df.write.format("jdbc").options(
            dbtable=self._stage, **self.database.options()
        )
        writer.mode("overwrite").save()

    def _execute(self, *statements: str) -> None:
        with self.database.transaction(self.spark) as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)

    def _existing(self) -> list[str]:
        """Return whichever of the target and origin tables exist.

        Names are compared case-insensitively because databases differ in how they fold case.
        """
        table_names = set()
        with self.database.transaction(self.spark) as connection:
            tables = connection.getMetaData().getTables(
                connection.getCatalog(), connection.getSchema(), "%", None
            )
            while tables.next():
                table_names.add(tables.getString("TABLE_NAME").lower())
        return [
            name for name in (self.name, self._origin) if name.lower() in table_names
        ]

    def _declaration(self, table: str) -> str:
        types: Mapping[str, str] = self._types
        if table == self._origin:
            position_types = dict.fromkeys(POSITION_FIELDS, "BIGINT")
            types = {self._key_name: types[self._key_name], **position_types}
        columns = ", ".join(
            f"{self._quoted(name)} {dtype}" for name, dtype in types.items()
        )
        return f"CREATE TABLE {table} ({columns}, PRIMARY KEY ({self._key}))"

    def _forget_staged_keys(self) -> list[str]:
        return [
            f"DELETE FROM {table} WHERE {self._key} IN (SELECT {self._key} FROM {self._stage})"
            for table in (self.name, self._origin)
        ]

    def _insert_rows(self) -> str:
        """Build the INSERT that copies staged rows into the target table.

        DISTINCT is needed because a task lost just after committing stages its rows again on retry.
        """
        columns = values = self._quoted(*self._types)
        if self._on_derby:
            casts = (
                f"CAST({self._quoted(name)} AS {dtype})"
                for name, dtype in self._types.items()
            )
            values = ", ".join(casts)
        return f"INSERT INTO {self.name} ({columns}) SELECT DISTINCT {values} FROM {self._stage}"

    def _insert_origins(self, values: str) -> str:
        origins_sql = f"SELECT DISTINCT {self._key}, {values} FROM {self._stage}"
        return f"INSERT INTO {self._origin} {origins_sql}"

    def _staged_is_earlier(self, fields: Sequence[str]) -> str:
        staged, existing = (
            f"{table}.{self._quoted(fields[0])}" for table in (self._stage, "o")
        )
        if len(fields) == 1:
            return f"{staged} < {existing}"
        tiebreaker = self._staged_is_earlier(fields[1:])
        return f"({staged} < {existing} OR ({staged} = {existing} AND {tiebreaker}))"

    def _quoted(self, *columns: str) -> str:
        return ", ".join(f"{self._quote}{name}{self._quote}" for name in columns)
