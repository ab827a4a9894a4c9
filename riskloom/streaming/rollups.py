"""Rollups and null counts maintained incrementally from a stream of history rows.

There is no watermark, because late data must always be counted. Spark therefore keeps a few numbers
of state per key and distinct mode value indefinitely; use the RocksDB state store for many keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.scalar import week_start
from riskloom.functions.sql_text import quote
from riskloom.operators.columns import with_column_names
from riskloom.operators.profile import missing_counts
from riskloom.operators.rollup import (
    Measure,
    Mode,
    mode_sort_key,
    final_aggregate,
    partial_aggregate,
)
from riskloom.sources.keyed_table import KeyedTable
from riskloom.streaming.queries import start


@dataclass(frozen=True)
class StreamingRollup:
    """Maintains a table with one row per key, equal to the `rollup` of all rows streamed so far."""

    out_dir: str
    key: str
    measures: Sequence[Measure]

    def start(self, df: DataFrame, interval: str | None = None) -> StreamingQuery:
        partials = partial_aggregate(df, self.key, self.measures, sums_apart=True)
        writer = partials.writeStream.outputMode("update").foreachBatch(self._store)
        return start(writer, self.out_dir, interval)

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            self._table(spark).read().select(self.key, *[m.name for m in self.measures])
        )

    def _table(self, spark: SparkSession) -> KeyedTable:
        # Counts only increase, so the mode is the stored mode or the most frequent updated value.
        merge_exprs = {}
        for measure in self.measures:
            if isinstance(measure, Mode):
                mode_expr = (
                    f"min({mode_sort_key(quote(measure.name), quote(measure.votes))})"
                )
                merge_exprs |= {
                    measure.name: f"{mode_expr}.value",
                    measure.votes: f"-{mode_expr}.behind",
                }
        return KeyedTable(spark, self.out_dir, [self.key], merge_exprs)

    def _store(self, updated_partials: DataFrame, batch_id: int) -> None:
        changes = final_aggregate(
            updated_partials, self.key, self.measures, keep_votes=True
        )
        self._table(changes.sparkSession).upsert(changes)


@dataclass(frozen=True)
class WeeklyNullCounts:
    """Maintains a table of row and null counts per week and column. Weeks start on Sunday.

    A late row updates its event-time week. Rows with a null `time_column` are excluded.
    """

    out_dir: str
    time_column: str

    def start(self, df: DataFrame, interval: str | None = None) -> StreamingQuery:
        columns = df.drop(self.time_column).columns
        dated_df = df.filter(isnotnull(self.time_column))
        weekly_df = dated_df.withColumn("week_start", week_start(col(self.time_column)))
        null_counts = with_column_names(
            missing_counts(weekly_df.drop(self.time_column), ["week_start"]), columns
        )
        writer = null_counts.writeStream.outputMode("update").foreachBatch(self._store)
        return start(writer, self.out_dir, interval)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._table(spark).read()

    def _table(self, spark: SparkSession) -> KeyedTable:
        return KeyedTable(spark, self.out_dir, ["week_start", "column_name"])

    def _store(self, changes: DataFrame, batch_id: int) -> None:
        self._table(changes.sparkSession).upsert(changes)
