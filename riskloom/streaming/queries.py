"""Helpers for restartable streaming queries.

Every job checkpoints to ``<out_dir>/progress``. When restarted with the same directory, it replays
at most its last micro-batch, and its writes are idempotent. By default a job processes all
available data and stops; pass a trigger `interval` to keep it running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from riskloom.sources.tables import replace_table

BATCH_COLUMN = "batch"


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(input_dir)


def start(
    writer: DataStreamWriter, out_dir: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{out_dir}/progress")
        .trigger(**trigger)
        .start()
    )


def append_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Write a micro-batch to its own table partition, which is overwritten on replay."""
    replace_table(rows, f"{table}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    """Read all rows that `append_batch` has written to a table."""
    return spark.read.parquet(table).drop(BATCH_COLUMN)
