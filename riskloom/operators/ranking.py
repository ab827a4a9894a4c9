"""Running totals and ranks over groups of any size.

A standard window sorts each group in a single task. Here, rows are range-partitioned by sort order
and each partition is summed independently. Only one subtotal per partition and group is exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, lit, row_number, spark_partition_id

from riskloom.runtime import checkpoint


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Add ``<column>_through`` (inclusive cumulative sum) and ``<column>_total`` per group.

    `order_by` must be unique within each group, so pre-aggregate repeated values; this also prevents
    partition skew from frequent values. `df` is evaluated eagerly and not recomputed by the result.
    """
    # Range boundaries are resampled on every execution, so checkpoint the partition assignment.
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )

    range_window = Window.partitionBy(*group_by).orderBy("_range")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals_df = partitioned_df.groupBy("_range", *group_by).agg(
        *[F.sum(name).alias(name) for name in sum_columns]
    )
    offsets_df = subtotals_df.select(
        "_range",
        *group_by,
        lit(True).alias("_carried"),
        *[F.sum(name).over(preceding_window).alias(name) for name in sum_columns],
        *[F.sum(name).over(full_window).alias(f"{name}_total") for name in sum_columns],
    )

    # In each partition, a group starts with an offset row holding its sum over preceding partitions.
    cumulative_window = (
        Window.partitionBy(*group_by, "_range")
        .orderBy(desc("_carried"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_sums = {
        f"{name}_through": F.sum(name).over(cumulative_window) for name in sum_columns
    }
    totals = {
        f"{name}_total": first(f"{name}_total").over(cumulative_window)
        for name in sum_columns
    }
    return (
        partitioned_df.withColumn("_carried", lit(False))
        .unionByName(offsets_df, allowMissingColumns=True)
        .repartitionById(partitioned_df.rdd.getNumPartitions() or 1, "_range")
        .withColumns(cumulative_sums | totals)
        .filter(~col("_carried"))
        .select(*df.columns, *cumulative_sums, *totals)
    )


def rank_rows(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add a 1-based ``rank`` in `order_by` order and the row count ``group_rows`` per group."""
    ranked_df = running_totals(
        df.withColumn("_one", lit(1).cast("bigint")), group_by, order_by, ["_one"]
    )
    renames = {"_one_through": "rank", "_one_total": "group_rows"}
    return ranked_df.withColumnsRenamed(renames).drop("_one")


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1.

    For `n` below 1,000, Spark limits each partition to `n` rows per group before the shuffle.
    """
    ranked_df = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_column) <= n)
