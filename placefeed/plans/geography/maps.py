"""Post density maps on square grids. Cells with too few authors are suppressed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
    struct,
)

from placefeed.defaults import MIN_AUTHORS
from placefeed.functions.common import all_not_null
from placefeed.functions.geo import grid_cell
from placefeed.job import Job
from placefeed.operators.graphs import connected_components, relabel
from placefeed.operators.posts import count_posts_and_authors, distinct_posts
from placefeed.sources.files import read_table
from placefeed.storage import materialize, store

MAX_TILE_DEGREES = 64
# Adjacency is symmetric, so four of the eight neighbour offsets cover every adjacent pair.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def count_by_cell_and_day(
    archive: DataFrame, cell_degrees: float = 0.25, min_authors: int = MIN_AUTHORS
) -> DataFrame:
    """Count posts and authors per UTC day and grid cell."""
    posts = distinct_posts(archive, "author_id", "day", *grid_cell(cell_degrees))
    valid_posts = posts.filter(all_not_null("cell_x", "day"))
    cells = count_posts_and_authors(valid_posts, "day", "cell_x", "cell_y")
    return cells.filter(col("authors") >= min_authors)


def build_tiles(
    archive: DataFrame, max_zoom: int = 12, min_authors: int = MIN_AUTHORS
) -> DataFrame:
    """Compute exact post and author counts per tile and zoom level.

    Each level halves the tile width. Posts are aggregated once by author and tile at `max_zoom`,
    then rolled up to the coarser levels.
    """
    zoom_shift = lit(max_zoom) - col("zoom")
    return (
        _count_by_cell_and_author(archive, MAX_TILE_DEGREES / 2**max_zoom)
        .withColumn("zoom", explode(sequence(lit(0), lit(max_zoom))))
        .groupBy(
            "zoom",
            call_function("shiftright", col("cell_x"), zoom_shift).alias("tile_x"),
            call_function("shiftright", col("cell_y"), zoom_shift).alias("tile_y"),
        )
        .agg(
            F.sum("posts").alias("posts"), count_distinct("author_id").alias("authors")
        )
        .filter(col("authors") >= min_authors)
    )


def find_hotspots(
    archive: DataFrame, cell_degrees: float = 1 / 32, min_authors: int = MIN_AUTHORS
) -> DataFrame:
    """Find the 8-connected components of cells with at least `min_authors` authors each.

    A hotspot is identified by its westernmost cell, with ties going to the southernmost.
    """
    cell_authors = materialize(
        _count_by_cell_and_author(archive, cell_degrees)
    ).withColumn("cell", _cell())
    counts = cell_authors.groupBy("cell_x", "cell_y").agg(
        count("author_id").alias("authors")
    )
    dense = materialize(counts.filter(col("authors") >= min_authors))
    neighbours = array(*(_cell(*offset) for offset in _NEIGHBOUR_OFFSETS))
    edges = dense.select(
        _cell().alias("source"), explode(neighbours).alias("target")
    ).join(dense.select(_cell().alias("target")), "target", "left_semi")
    cells = dense.select(_cell().alias("cell"), _cell().alias("area"))
    areas = relabel(cells, connected_components(edges), "area")
    return (
        cell_authors.join(areas, "cell")
        .groupBy("area.cell_x", "area.cell_y")
        .agg(
            count_distinct("cell").alias("cells"),
            F.sum("posts").alias("posts"),
            count_distinct("author_id").alias("authors"),
        )
    )


def geo_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per quarter-degree cell and day, for cells with at least three authors."""
    return count_by_cell_and_day(read_table(spark, data_dir, "post_archive"))


def map_tiles(spark: SparkSession, data_dir: str, job: Job | None = None) -> DataFrame:
    """Write the dashboard's density tiles partitioned by zoom level, and return them."""
    tiles = build_tiles(read_table(spark, data_dir, "post_archive"))
    return store(tiles, (job or Job.new(spark)).path("tiles"), "zoom", name="map_tiles")


def geo_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find activity hotspots by merging adjacent dense grid cells."""
    return find_hotspots(read_table(spark, data_dir, "post_archive"))


def _count_by_cell_and_author(archive: DataFrame, cell_degrees: float) -> DataFrame:
    """Count posts per grid cell and author."""
    posts = distinct_posts(archive, "author_id", *grid_cell(cell_degrees)).filter(
        all_not_null("cell_x")
    )
    return posts.groupBy("cell_x", "cell_y", "author_id").agg(count("*").alias("posts"))


def _cell(dx: int = 0, dy: int = 0) -> Column:
    """Return the row's cell as a sortable struct, offset `dx` cells east and `dy` cells north."""
    cell_x = col("cell_x") + dx
    cell_y = col("cell_y") + dy
    return struct(cell_x.alias("cell_x"), cell_y.alias("cell_y"))
