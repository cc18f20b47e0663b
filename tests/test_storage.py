"""Test that intermediate results are written to storage shared by all executors."""

from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from placefeed.sinks import batch_folders
from placefeed.sinks.batch_folders import BatchFolderSink
from placefeed.storage import materialize_with_metric, read_stored, shared_folder, store


def create_spark_session(master, checkpoint_dir=None):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_shared_folder_uses_configured_checkpoint_dir():
    spark = create_spark_session("yarn", "hdfs:///shared/")
    assert shared_folder(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_not_called()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(create_spark_session("yarn"))


def test_materialized_rows_are_read_from_shared_folder(spark):
    materialized_df, total = materialize_with_metric(spark.range(5), F.sum("id"))
    assert (materialized_df.count(), total) == (5, 10)
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_store_replaces_output_atomically_without_deleting_files(spark, tmp_path):
    output_path = str(tmp_path)
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.touch()
    original_df = store(spark.range(3), output_path, name="numbers")
    failing_df = original_df.select(
        raise_error("made-up failure").cast("long").alias("id")
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        store(failing_df, output_path, name="numbers")
    assert (
        read_stored(spark, output_path).count()
        == spark.sql("SELECT * FROM numbers").count()
        == 3
    )

    store(original_df.filter("id > 0"), output_path, name="numbers")
    assert (
        read_stored(spark, output_path).count()
        == spark.sql("SELECT * FROM numbers").count()
        == 2
    )
    assert original_df.count() == 3 and unrelated_file.exists()


def test_uncommitted_batch_is_not_read(spark, tmp_path, monkeypatch):
    sink = BatchFolderSink(spark, str(tmp_path), spark.range(0).schema)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up outage"):
        patch.setattr(
            batch_folders, "promote", Mock(side_effect=OSError("made-up outage"))
        )
        sink.append(spark.range(2), batch_id=0)
    assert sink.read().count() == 0

    sink.append(spark.range(3), batch_id=0)
    assert sink.read().count() == spark.read.parquet(str(tmp_path)).count() == 3
