"""Read and write Parquet tables, and create small DataFrames from in-memory rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.runtime import run_in_parallel
from riskloom.sources import files

# The typical Parquet row group size, and the minimum on-disk size that justifies a task.
ROW_GROUP_BYTES = 128 << 20
MIN_TASK_BYTES = 192 << 10


def read_parquet(spark: SparkSession, path: str, spread: bool = False) -> DataFrame:
    """Read a Parquet file or directory.

    One task reads a whole row group, so a small table leaves most cores idle. Set `spread` to
    repartition such a table before expensive per-row work. Large tables are never repartitioned.
    """
    df = spark.read.parquet(path)
    if not spread:
        return df
    size_bytes = files.size_in_bytes(spark, path)
    num_row_groups = len(df.inputFiles()) + size_bytes // ROW_GROUP_BYTES
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // MIN_TASK_BYTES
    )
    return df.repartition(num_partitions) if num_partitions > 2 * num_row_groups else df


def read_table(
    spark: SparkSession, folder: str, name: str, spread: bool = False
) -> DataFrame:
    return read_parquet(spark, f"{folder}/{name}.parquet", spread)


def read_tables(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> list[DataFrame]:
    """Read several tables from one directory, listing their files in parallel."""
    return run_in_parallel(
        spark, *[partial(read_table, spark, folder, name) for name in names]
    )


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few rows. Spark knows its size and starts no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
