"""Batch loads from the archive into the serving tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, isnull, size, struct, when

from placefeed.defaults import HOME_COUNTRY
from placefeed.functions.common import all_not_null
from placefeed.job import Job
from placefeed.operators.flattening import (
    overlong_values,
    to_scalar_rows,
    to_serving_rows,
)
from placefeed.operators.ranking import first_per_key
from placefeed.operators.selection import in_country
from placefeed.schema import SERVING_BY_ID, SERVING_BY_TIME
from placefeed.sinks.catalog_table import CatalogTable
from placefeed.sinks.folder_table import FolderTable
from placefeed.sinks.keyed import KeyedTable
from placefeed.sources.files import read_table
from placefeed.storage import cached, materialize, store

SERVING_DATABASE = "placefeed_serving"


def catalog_serving_table(spark: SparkSession, folder: str) -> CatalogTable:
    """Return the eight-column serving table in Spark's catalog, stored under `folder`."""
    return CatalogTable(spark, SERVING_DATABASE, "posts", folder, SERVING_BY_TIME)


def rebuild_table(
    archive: DataFrame, table: KeyedTable | CatalogTable, country: str = HOME_COUNTRY
) -> DataFrame:
    """Drop and recreate a serving table, load one country's posts and return its contents.

    On a key collision, such as posts from the same second, the post with the lowest id is kept.
    """
    table.recreate(
        first_per_key(_country_rows(archive, country), table.layout.key, "id")
    )
    return table.read()


def backfill_table(
    archive: DataFrame,
    table: KeyedTable,
    country: str = HOME_COUNTRY,
    before_write: Callable[[], None] | None = None,
) -> DataFrame:
    """Upsert one country's posts into an id-keyed table, and return it with each row's `outcome`.

    The write is atomic and idempotent: neither a failed run nor a rerun changes the table.
    Previously deleted posts are not reinserted. `before_write` is called after the posts are
    materialized and blocks the write until it returns.
    """
    table.create()
    values = struct(*SERVING_BY_TIME.columns)
    stored_rows = table.read().select("id", values.alias("stored"))
    outcome = when(isnull("stored"), "inserted").when(
        values != col("stored"), "updated"
    )
    posts = materialize(
        _country_rows(archive, country)
        .dropDuplicates(["id"])
        .join(stored_rows, "id", "left")
        .withColumn("outcome", outcome)
        .drop("stored")
    )
    if before_write:
        before_write()
    table.upsert(posts)
    outcomes = posts.filter(all_not_null("outcome")).select("id", "outcome")
    return table.read().join(outcomes, "id", "left").fillna({"outcome": "unchanged"})


def load_with_quarantine(
    archive: DataFrame, table: KeyedTable, quarantine_path: str
) -> DataFrame:
    """Upsert the posts that fit the table's column widths and return the rejected posts.

    Rejected posts are written untruncated to `quarantine_path`, with violations in `overlong`.
    """
    table.create()
    posts = to_scalar_rows(archive, "id").filter(all_not_null("event_time")).distinct()
    with cached(
        posts.withColumn("overlong", overlong_values(table.layout.widths))
    ) as checked_posts:
        is_valid = size("overlong") == 0
        table.upsert(checked_posts.filter(is_valid))
        return store(checked_posts.filter(~is_valid), quarantine_path)


def serving_table_rebuild(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Recreate the serving database and its time-keyed table, and reload the home country."""
    table = catalog_serving_table(spark, (job or Job.new(spark)).folder)
    return rebuild_table(read_table(spark, data_dir, "post_archive"), table)


def serving_backfill_upsert(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Backfill the id-keyed serving table from the archive and report each row's outcome."""
    path = (job or Job.new(spark)).path("serving")
    table = FolderTable(spark, path, SERVING_BY_ID, name="serving_backfill_upsert")
    table.create(read_table(spark, data_dir, "serving_by_id"))
    return backfill_table(read_table(spark, data_dir, "post_archive"), table)


def width_rejects(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Load the posts that fit the column widths and return one row per width violation."""
    job = job or Job.new(spark)
    table = FolderTable(spark, job.path("serving"), SERVING_BY_ID)
    archive = read_table(spark, data_dir, "post_archive")
    rejected = load_with_quarantine(archive, table, job.path("quarantine"))
    return rejected.select("id", inline("overlong"))


def _country_rows(archive: DataFrame, country: str) -> DataFrame:
    return to_serving_rows(archive.filter(in_country(country)), "id").filter(
        all_not_null("event_time")
    )
