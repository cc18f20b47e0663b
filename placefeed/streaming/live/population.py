"""Maintain a live map of author counts by latest post location, with small cells suppressed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_seconds, unix_seconds, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from placefeed.defaults import MIN_AUTHORS
from placefeed.functions.common import all_not_null
from placefeed.functions.geo import grid_cell
from placefeed.functions.times import utc_day
from placefeed.job import Job
from placefeed.operators.posts import select_posts
from placefeed.schema import DATE, INT, LONG, TableLayout, struct_type
from placefeed.sinks.folder_table import FolderTable
from placefeed.sources.files import stream_table
from placefeed.storage import cached
from placefeed.streaming.runner import for_each_batch
from placefeed.streaming.state import emit_summary_changes

_CELL_FIELDS = {"cell_x": INT, "cell_y": INT}
_BY_BAND = "shiftright(cell_x, 6)"
POPULATION_MAP_LAYOUT = TableLayout(
    struct_type(**_CELL_FIELDS, authors=LONG, last_day=DATE),
    (*_CELL_FIELDS,),
    partition=_BY_BAND,
)
# Count authors by the day of their latest post, so that a cell's `last_day` can move back when
# its most recent author moves to another cell.
_AUTHOR_COUNTS_LAYOUT = TableLayout(
    struct_type(**_CELL_FIELDS, day=DATE, authors=LONG),
    (*_CELL_FIELDS, "day"),
    partition=_BY_BAND,
)


def map_population(
    archive: DataFrame,
    population_table: FolderTable,
    job: Job,
    cell_degrees: float = 0.25,
    min_authors: int = MIN_AUTHORS,
) -> StreamingQuery:
    """Upsert author counts per grid cell into `population_table`, by latest geotagged post.

    Cells that fall below `min_authors` are removed for privacy. Author locations are stored only
    in the job's checkpoint, and the counts of suppressed cells in its `head_counts` table. Neither
    should be published.
    """
    counts_table = FolderTable(
        archive.sparkSession, job.path("head_counts"), _AUTHOR_COUNTS_LAYOUT
    )
    posts = select_posts(archive, "author_id", "event_time", *grid_cell(cell_degrees))
    author_locations = posts.filter(
        all_not_null("author_id", "cell_x", "event_time")
    ).select(
        "author_id", unix_seconds("event_time").alias("second"), "id", *_CELL_FIELDS
    )
    cell_cols = [col(name).cast(data_type) for name, data_type in _CELL_FIELDS.items()]
    counts = (
        emit_summary_changes(author_locations, "author_id", lambda rows: [max(rows)])
        .groupBy(*cell_cols, utc_day(timestamp_seconds("second")).alias("day"))
        .agg(F.sum("sign").alias("authors"))
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            counts_table.upsert(batch_df, remove_where=col("authors") == 0)
            changed_cells = batch_df.select(*_CELL_FIELDS).distinct()
            bands = [
                band
                for (band,) in changed_cells.selectExpr(_BY_BAND).distinct().collect()
            ]
            totals = (
                changed_cells.join(counts_table.read(bands), list(_CELL_FIELDS), "left")
                .groupBy(*_CELL_FIELDS)
                .agg(F.sum("authors").alias("authors"), F.max("day").alias("last_day"))
            )
            population_table.upsert(
                totals, remove_where=zeroifnull("authors") < max(min_authors, 1)
            )

    return for_each_batch(counts, write_batch, job, "update")


def population_map_stream(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Count authors per quarter-degree cell by latest post, for cells with at least three."""
    job = job or Job.new(spark)
    population_table = FolderTable(spark, job.path("map"), POPULATION_MAP_LAYOUT)
    map_population(
        stream_table(spark, data_dir, "post_archive"), population_table, job
    ).awaitTermination()
    return population_table.read()
