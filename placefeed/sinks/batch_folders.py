"""Append-only sink that writes one subfolder per micro-batch."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from placefeed.filesystem import exists, promote
from placefeed.schema import LONG, fields_of, struct_type
from placefeed.storage import empty_dataframe, write_folder


@dataclass(frozen=True)
class BatchFolderSink:
    """Idempotent sink that writes each micro-batch of a single stream exactly once.

    Each batch is written to a staging folder that readers ignore, then renamed when complete. Any
    Parquet reader of the folder therefore sees each row once, even if a batch is replayed.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        batch_path = f"{self.path}/batch_id={batch_id}"
        if not exists(self.spark, batch_path):
            staging_path = f"{self.path}/_draft-{uuid.uuid4().hex}"
            write_folder(df.select(*self.schema.fieldNames()), staging_path)
            promote(self.spark, staging_path, batch_path)
        return self.spark.read.schema(self.schema).parquet(batch_path)

    def read(self) -> DataFrame:
        """Read all committed batches, including the `batch_id` partition column."""
        schema = struct_type(**fields_of(self.schema), batch_id=LONG)
        if not exists(self.spark, self.path):
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path)
