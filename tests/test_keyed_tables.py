"""Tests that the keyed tables, `FolderTable` and `JdbcTable`, provide the same guarantees."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, isnull, raise_error, when

from placefeed.operators.records import POSITION
from placefeed.schema import LONG, SERVING_BY_TIME, STRING, TableLayout, struct_type
from placefeed.sinks.catalog_table import CatalogTable
from placefeed.sinks.folder_table import FolderTable
from placefeed.sinks.jdbc_table import JdbcTable
from tests.comparing import assert_rows
from tests.databases import embedded_database
from tests.samples import timestamp_at, create_df

NOTES_LAYOUT = TableLayout(
    struct_type(id=LONG, note=STRING),
    key=("id",),
    widths={"note": 6},
    partition="id div 4",
)


def create_notes_df(spark, *rows):
    return create_df(spark, NOTES_LAYOUT.schema, rows)


def create_claims_df(spark, *rows):
    return create_df(spark, struct_type(id=LONG, note=STRING, position=POSITION), rows)


@pytest.fixture
def in_folder(spark, tmp_path):
    return FolderTable(
        spark, str(tmp_path / "notes"), NOTES_LAYOUT, "notes", merge_after=3
    )


@pytest.fixture
def in_database(spark, tmp_path):
    return JdbcTable(spark, embedded_database(spark, tmp_path), "notes", NOTES_LAYOUT)


@pytest.fixture(params=["in_folder", "in_database"])
def table(request):
    table = request.getfixturevalue(request.param)
    table.create()
    return table


def test_upsert_replaces_whole_rows_and_is_idempotent(spark, table):
    assert_rows(table.read(), [])
    table.recreate(create_notes_df(spark, (1, "one"), (2, "two")))
    for _ in range(2):
        table.upsert(create_notes_df(spark, (2, None), (3, "😀" * 6)))
    table.upsert(create_notes_df(spark))
    table.create()
    assert_rows(table.read(), [(1, "one"), (2, None), (3, "😀" * 6)])


def test_insert_keeps_earliest_record_across_batches_and_preserves_preloaded_rows(
    spark, table
):
    first_df = create_claims_df(
        spark, (1, "no", (-9, 0, 0)), (2, "no", (5, 1, 0)), (3, "yes", (5, 0, 9))
    )
    second_df = create_claims_df(
        spark, (2, "yes", (5, 0, 7)), (3, "no", (6, 0, 0)), (4, None, (1, 1, 1))
    )
    table.recreate(create_notes_df(spark, (1, "loaded")))
    for batch_df in (first_df, second_df, first_df):
        table.insert_earliest(batch_df)
    assert_rows(table.read(), [(1, "loaded"), (2, "yes"), (3, "yes"), (4, None)])


def test_tombstones_block_reinsertion_until_table_is_recreated(spark, table):
    redelivered_df = create_claims_df(
        spark, (1, "again", (0, 0, 0)), (9, "late", (0, 0, 1))
    )
    table.recreate(create_notes_df(spark, (1, "one"), (2, "two")))
    table.delete(create_df(spark, "id long", [(1,), (9,)]))
    table.insert_earliest(redelivered_df)
    table.upsert(redelivered_df)
    assert_rows(table.read(), [(2, "two")])

    table.recreate()
    table.insert_earliest(redelivered_df)
    assert_rows(table.read(), [(1, "again"), (9, "late")])


def test_failed_write_leaves_table_unchanged(spark, table):
    table.recreate(create_notes_df(spark, (1, "one")))
    failing_expr = when(col("id") < 7, "new").otherwise(raise_error("made-up failure"))
    with pytest.raises(PySparkException, match="made-up failure"):
        table.upsert(spark.range(8, numPartitions=4).withColumn("note", failing_expr))
    assert_rows(table.read(), [(1, "one")])

    table.upsert(create_notes_df(spark, (2, "two")))
    assert_rows(table.read(), [(1, "one"), (2, "two")])


def read_raw_rows(table):
    """Read all Parquet files under the table's path directly, including superseded files."""
    files = [str(path) for path in Path(table.path).rglob("*.parquet")]
    return table.spark.read.parquet(*files).select("id", "note")


def test_random_upserts_keep_keys_unique_and_subfolder_count_bounded(spark, in_folder):
    rng, expected = Random(3), {}
    for batch_id in range(8):
        rows = [
            (key, rng.choice([str(batch_id), None])) for key in rng.sample(range(12), 4)
        ]
        in_folder.upsert(create_notes_df(spark, *rows), remove_where=isnull("note"))
        expected |= dict(rows)
    in_folder.files.purge()

    assert len(list(Path(in_folder.path).glob("write-*/part=*"))) <= 3 * 3
    for rows in (
        in_folder.read(),
        spark.sql("SELECT * FROM notes"),
        read_raw_rows(in_folder),
    ):
        assert_rows(rows, [row for row in expected.items() if row[1]])
        assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()


def test_replayed_batch_writes_no_duplicates(spark, in_folder):
    batch_df = create_claims_df(spark, (1, "one", (0, 0, 0)), (7, "seven", (0, 0, 1)))
    for _ in range(2):
        in_folder.insert_earliest(batch_df)
    assert_rows(read_raw_rows(in_folder), [(1, "one"), (7, "seven")])


def test_upsert_reads_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path), NOTES_LAYOUT)
    table.recreate(create_notes_df(spark, (1, "one"), (5, "five")))
    unaffected_subfolder, _ = table.files.latest().subfolders
    next((tmp_path / unaffected_subfolder).glob("*.parquet")).write_text(
        "damaged for the test"
    )
    table.upsert(create_notes_df(spark, (5, "new"), (9, "nine")))
    assert unaffected_subfolder in table.files.latest().subfolders
    assert_rows(table.read([1, 2]), [(5, "new"), (9, "nine")])


def test_handles_null_keys_null_values_and_preloaded_duplicates(spark, tmp_path):
    table = FolderTable(
        spark, str(tmp_path), TableLayout(NOTES_LAYOUT.schema, key=("id",))
    )
    preloaded_rows = [(None, None), (1, None), (2, "twice"), (2, "twice")]
    table.recreate(create_notes_df(spark, *preloaded_rows, (3, "gone"), (3, "gone")))
    table.insert_earliest(
        create_claims_df(spark, *((key, "no", (0, 0, 0)) for key in (None, 1, 2)))
    )
    table.delete(create_df(spark, "id long", [(3,)]))
    table.delete(create_df(spark, "id long", []))
    assert_rows(table.read(), preloaded_rows)

    table.upsert(create_notes_df(spark, (None, "new"), (3, "back")))
    assert_rows(table.read(), [(None, "new"), *preloaded_rows[1:]])


def test_delete_leaves_tombstone_and_writer_purges_only_own_files(spark, in_folder):
    in_folder.recreate(create_notes_df(spark, (1, "secret"), (2, "two")))
    second_writer = FolderTable(spark, in_folder.path, NOTES_LAYOUT)
    second_writer.delete(create_df(spark, "id long", [(1,)]))
    second_writer.files.purge()
    assert len(second_writer.files.superseded()) == 1

    in_folder.files.purge()
    assert_rows(read_raw_rows(in_folder), [(1, None), (2, "two")])


def test_concurrent_writers_do_not_lose_updates(spark, in_folder):
    in_folder.recreate(create_notes_df(spark, *((key, "old") for key in range(4))))

    def upsert_note(key):
        FolderTable(spark, in_folder.path, NOTES_LAYOUT, "notes").upsert(
            create_notes_df(spark, (key, "new"))
        )

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(upsert_note, range(4)))
    assert_rows(spark.table("notes"), [(key, "new") for key in range(4)])


def test_threads_sharing_table_instance_write_without_retries(spark, in_folder):
    in_folder.recreate(create_notes_df(spark, *((key, "old") for key in range(4))))
    with ThreadPoolExecutor(4) as pool:
        list(
            pool.map(
                in_folder.upsert,
                [create_notes_df(spark, (key, "new")) for key in range(4)],
            )
        )
    assert_rows(spark.table("notes"), [(key, "new") for key in range(4)])
    assert len(list(Path(in_folder.path).glob("write-*"))) == 1 + 4


def test_read_raises_on_missing_subfolder(spark, in_folder):
    for key in (1, 2):
        in_folder.upsert(create_notes_df(spark, (key, "note")))
    shutil.rmtree(min(Path(in_folder.path).glob("write-*")))
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        in_folder.read()


def test_folder_table_rejects_mismatched_key_columns(spark, in_folder):
    in_folder.upsert(create_notes_df(spark, (1, "one")))
    note_keyed_table = FolderTable(
        spark, in_folder.path, TableLayout(NOTES_LAYOUT.schema, key=("note",))
    )
    with pytest.raises(ValueError, match="is keyed by id"):
        note_keyed_table.upsert(create_notes_df(spark, (2, "two")))


def test_jdbc_table_rolls_back_rejected_batch(spark, in_database):
    in_database.recreate(create_notes_df(spark, (1, "one")))
    key_overflow_df = create_df(
        spark, "id decimal(25, 0), note string", [(1, "new"), (10**22, "new")]
    )
    with pytest.raises(Py4JJavaError, match="BIGINT"):
        in_database.upsert(key_overflow_df)
    assert_rows(in_database.read(), [(1, "one")])


def test_deduplicates_rows_staged_by_retried_task(spark, in_database):
    in_database.create()
    in_database.insert_earliest(create_claims_df(spark, *[(1, "one", (0, 0, 0))] * 2))
    assert_rows(in_database.read(), [(1, "one")])


def test_rejects_sql_injection_in_table_name(spark, in_database):
    with pytest.raises(ValueError, match="plain SQL name"):
        JdbcTable(spark, in_database.database, "notes; DROP TABLE notes", NOTES_LAYOUT)


def test_catalog_table_declares_and_enforces_varchar_lengths(spark, tmp_path):
    table = CatalogTable(spark, "widths", "posts", str(tmp_path), SERVING_BY_TIME)
    table.recreate()
    column_types = [
        (row[0], row[1]) for row in spark.sql(f"DESCRIBE {table.full_name}").collect()
    ]
    assert column_types[:3] == [
        ("event_time", "timestamp"),
        ("screen_name", "varchar(50)"),
        ("text", "varchar(200)"),
    ]
    with pytest.raises(PySparkException, match="EXCEED_LIMIT_LENGTH"):
        table.recreate(
            create_df(
                spark,
                "serving_by_time",
                [{"event_time": timestamp_at(), "country": "x" * 51}],
            )
        )


def test_recreate_does_not_drop_database_containing_other_tables(spark, tmp_path):
    other_table = CatalogTable(spark, "shared", "theirs", str(tmp_path), NOTES_LAYOUT)
    other_table.recreate(create_notes_df(spark, (1, "one")))
    with pytest.raises(ValueError, match="also holds theirs"):
        CatalogTable(spark, "shared", "ours", str(tmp_path), NOTES_LAYOUT).recreate()
    assert_rows(other_table.read(), [(1, "one")])
