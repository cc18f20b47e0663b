"""Deployment settings loaded from an INI file, with secrets read from environment variables."""

from __future__ import annotations

import configparser
import os
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, fields
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from placefeed import defaults
from placefeed.functions.geo import BoundingBox
from placefeed.job import Job
from placefeed.operators import selection
from placefeed.schema import SERVING_BY_ID, SERVING_BY_TIME, TABLES
from placefeed.sinks.folder_table import FolderTable
from placefeed.sinks.jdbc_table import DatabaseConfig, JdbcTable
from placefeed.sinks.keyed import KeyedTable
from placefeed.sources.files import read_parquet, stream_parquet, stream_text
from placefeed.sources.topics import FolderTopic, KafkaTopic, Topic

PASSWORD_VARIABLE = "PLACEFEED_RDBMS_PASSWORD"
# Maps environment variables to client options: PLACEFEED_KAFKA_SASL_JAAS_CONFIG -> sasl.jaas.config
KAFKA_VARIABLE_PREFIX = "PLACEFEED_KAFKA_"

_LAYOUTS = {"event_time": SERVING_BY_TIME, "id": SERVING_BY_ID}
_FEED_PATHS = {
    "box": selection.BOX_PATHS,
    "terms": selection.TERM_PATHS,
    "sample": selection.SAMPLE_PATHS,
}
_COUNTRY_FILTERS = {
    "place": selection.in_country,
    "profile": selection.with_profile_location,
}


class SettingsError(ValueError):
    """Raised when a setting is missing, unknown or invalid."""


@dataclass(frozen=True)
class Settings:
    """What the jobs read, select and write. `examples/settings.ini` explains each setting."""

    job_folder: str
    trigger_interval: str | None = None

    archive_path: str | None = None
    feed_path: str | None = None
    feed_format: str = "parquet"
    select_by: str = "box"
    box: BoundingBox = defaults.HOME_BBOX
    terms: str = defaults.TRACK_TERMS
    sample_fraction: float = 0.1
    sample_seed: int = 42
    separator: str = ","
    quote: str | None = None
    positions: Mapping[str, int] = field(
        default_factory=defaults.DELIMITED_POSITIONS.copy
    )

    kafka_servers: str | None = None
    topics_folder: str | None = None
    kafka_input_topic: str = defaults.TOPIC
    kafka_results_topic: str = defaults.RESULTS_TOPIC
    kafka_group_id: str = defaults.CONSUMER_GROUP
    kafka_starting_offsets: str = "earliest"
    kafka_records_per_batch: int = KafkaTopic.records_per_batch
    view_seconds: float = defaults.VIEW_SECONDS
    preview_rows: int | None = None
    keep_days: int = defaults.RETENTION_DAYS
    as_of: date | None = None

    country_code: str = defaults.HOME_COUNTRY
    country_from: str = "place"

    rdbms_url: str | None = None
    tables_folder: str | None = None
    rdbms_driver: str | None = None
    rdbms_table: str = "posts"
    rdbms_user: str | None = None
    rdbms_connections: int = DatabaseConfig.connections
    table_key: str = "event_time"

    def __post_init__(self) -> None:
        self._check_choice("feed_format", ("parquet", "text"))
        self._check_choice("select_by", _FEED_PATHS)
        self._check_choice("country_from", _COUNTRY_FILTERS)
        self._check_choice("table_key", _LAYOUTS)
        if not 0 <= self.sample_fraction <= 1:
            raise SettingsError("sample_fraction must be from 0 to 1")
        if self.kafka_servers is None and self.kafka_starting_offsets != "earliest":
            raise SettingsError("kafka_starting_offsets needs kafka_servers")

    @classmethod
    def load(
        cls, path: str | None, overrides: Mapping[str, str] | None = None
    ) -> Settings:
        """Read the `[DEFAULT]` section of an INI file, if one is given, and apply `overrides`."""
        parser = configparser.ConfigParser(interpolation=None)
        if path is not None and not parser.read(path, encoding="utf-8"):
            raise SettingsError(f"cannot read the settings file {path}")
        config = {**parser.defaults(), **(overrides or {})}
        if "rdbms_password" in config:
            raise SettingsError(
                f"keep the password out of the settings: set {PASSWORD_VARIABLE}"
            )
        if unknown := config.keys() - {setting.name for setting in fields(cls)}:
            raise SettingsError(f"unknown settings: {', '.join(sorted(unknown))}")
        if not config.get("job_folder"):
            raise SettingsError("job_folder is not set")
        return cls(
            **{
                name: _convert_setting(name, text)
                for name, text in config.items()
                if text
            }
        )

    def job(self, name: str) -> Job:
        """Build the named job for this deployment."""
        return Job(self.job_folder, self.trigger_interval).stage(name)

    def archive(self, spark: SparkSession) -> DataFrame:
        """Read the post archive."""
        return read_parquet(
            spark, self.required("archive_path"), TABLES["post_archive"]
        )

    def feed(self, spark: SparkSession, table: str = "feed_lines") -> DataFrame:
        """Stream the raw feed with the columns of `feed_lines` or `delimited_lines`."""
        path = self.required("feed_path")
        schema = TABLES[table]
        if self.feed_format == "parquet":
            return stream_parquet(spark, path, schema)
        return stream_text(spark, path).withColumnRenamed(
            "payload", schema.fieldNames()[-1]
        )

    def feed_filter(self) -> Column:
        """Return the predicate that selects which payloads the producer forwards."""
        if self.select_by == "terms":
            return selection.matching_terms(self.terms)
        if self.select_by == "sample":
            return selection.in_sample(self.sample_fraction, self.sample_seed)
        return selection.in_box(self.box)

    def feed_paths(self) -> tuple[str, ...]:
        """Return the paths of the payload fields that `feed_filter` reads."""
        return _FEED_PATHS[self.select_by]

    def country_filter(self) -> Column:
        """Return the predicate that matches posts from the configured country."""
        return _COUNTRY_FILTERS[self.country_from](self.country_code)

    def topic(self, name: str | None = None) -> Topic:
        """Return the named or input topic: Kafka if servers are set, otherwise folder-backed."""
        name = name or self.kafka_input_topic
        if self.kafka_servers is None:
            folder = self.required("topics_folder", instead="kafka_servers")
            return FolderTopic(f"{folder}/{name}", name)
        client_options = {
            env_var.removeprefix(KAFKA_VARIABLE_PREFIX).lower().replace("_", "."): value
            for env_var, value in os.environ.items()
            if env_var.startswith(KAFKA_VARIABLE_PREFIX)
        }
        return KafkaTopic(
            servers=self.kafka_servers,
            name=name,
            group=self.kafka_group_id,
            starting_offsets=self.kafka_starting_offsets,
            records_per_batch=self.kafka_records_per_batch,
            client_options=client_options,
        )

    def table(self, spark: SparkSession, writer: str = "serve") -> KeyedTable:
        """Return the serving table: JDBC if a URL is set, otherwise folder-backed."""
        layout = _LAYOUTS[self.table_key]
        if self.rdbms_url is None:
            folder = self.required("tables_folder", instead="rdbms_url")
            return FolderTable(
                spark, f"{folder}/{self.rdbms_table}", layout, self.rdbms_table
            )
        db_config = DatabaseConfig(
            url=self.rdbms_url,
            driver_class=self.required("rdbms_driver"),
            user=self.rdbms_user,
            password=os.environ.get(PASSWORD_VARIABLE),
            connections=self.rdbms_connections,
        )
        return JdbcTable(
            spark, db_config, self.rdbms_table, layout, stage=f"stage_{writer}"
        )

    def required(self, name: str, instead: str | None = None) -> str:
        """Return a setting that the current job requires, or raise `SettingsError` if unset."""
        value = getattr(self, name)
        if value is None:
            raise SettingsError(
                f"set {instead} or {name}" if instead else f"{name} is not set"
            )
        return value

    def _check_choice(self, name: str, choices: Collection[str]) -> None:
        if getattr(self, name) not in choices:
            raise SettingsError(f"{name} must be one of: {', '.join(choices)}")


def _parse_box(text: str) -> BoundingBox:
    west, south, east, north = map(float, text.split(","))
    return BoundingBox(west, south, east, north)


def _parse_positions(text: str) -> dict[str, int]:
    pairs = (item.split(":") for item in text.split(","))
    overrides = {name.strip(): int(index) for name, index in pairs}
    if unknown := overrides.keys() - defaults.DELIMITED_POSITIONS.keys():
        raise ValueError(f"unknown fields {', '.join(sorted(unknown))}")
    return defaults.DELIMITED_POSITIONS | overrides


_CONVERTERS: dict[str, Callable[[str], Any]] = {
    "box": _parse_box,
    "positions": _parse_positions,
    "separator": lambda text: text.replace(r"\t", "\t"),
    "sample_fraction": float,
    "sample_seed": int,
    "kafka_records_per_batch": int,
    "view_seconds": float,
    "preview_rows": int,
    "keep_days": int,
    "as_of": date.fromisoformat,
    "rdbms_connections": int,
}


def _convert_setting(name: str, text: str) -> Any:
    try:
        return _CONVERTERS.get(name, str)(text)
    except ValueError as error:
        raise SettingsError(f"cannot use {name} = {text}: {error}") from error
