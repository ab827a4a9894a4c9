"""Schema inference, validation and loading for CSV files delivered as a table of raw lines.

The input table has ``line_id``, ``file_name``, ``line_no`` (1 is the header) and ``line_text``.
Lines are parsed independently, so a file of any size is distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from riskloom.functions import csv_text
from riskloom.functions.scalar import array_literal
from riskloom.runtime import run_in_parallel
from riskloom.sources.tables import replace_table

LINE_COLUMNS = ("line_id", "file_name", "line_no")
VALIDATION_STATUSES = ("ok", "bad_shape", "bad_number", "missing_key")


def _fields(lines: DataFrame) -> DataFrame:
    """Explode well-formed lines into one row per field, with the field count as ``width``."""
    split_df = lines.select(
        "file_name", csv_text.split_record(col("line_text")).alias("fields")
    )
    fields = split_df.selectExpr(
        "file_name", "size(fields) AS width", "posexplode_outer(fields)"
    )
    return fields.filter("pos IS NOT NULL").select(
        "file_name",
        "width",
        (col("pos") + 1).alias("column_no"),
        csv_text.unwrap(col("col")).alias("text"),
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer each file's column names, types, and value and null counts from well-formed records.

    Records are aggregated by field count before being joined to the header, so those with a
    mismatched count are dropped by a join of two small tables.
    """
    join_keys = ["file_name", "width", "column_no"]
    headers = _fields(lines.filter("line_no = 1")).withColumnRenamed(
        "text", "column_name"
    )
    column_stats = (
        _fields(lines.filter("line_no != 1"))
        .groupBy(*join_keys)
        .agg(
            F.max(csv_text.type_rank(col("text"))).alias("rank"),
            count("text").alias("value_count"),
            count_if(isnull("text")).alias("null_count"),
        )
    )
    dtype = coalesce(
        array_literal(csv_text.TYPES, "string")[col("rank")], lit("string")
    )
    return (
        headers.join(column_stats, join_keys, "left")
        .withColumn("dtype", dtype)
        .select(
            "file_name",
            "column_no",
            "column_name",
            "dtype",
            "value_count",
            "null_count",
        )
        .fillna(0, ["value_count", "null_count"])
    )


@dataclass(frozen=True)
class LineSchema:
    """A declared CSV schema: the ordered fields with their types, and the non-nullable keys."""

    types: Mapping[str, str]
    keys: Sequence[str]

    def check(self, lines: DataFrame) -> DataFrame:
        """Parse and validate non-header lines, adding a ``verdict``. Supports streaming input."""
        passthrough_columns = [*LINE_COLUMNS, "line_text"]
        split_df = lines.filter("line_no != 1").select(
            *passthrough_columns,
            csv_text.split_record(col("line_text")).alias("_fields"),
        )
        raw_fields_df = split_df.select(
            *passthrough_columns,
            size("_fields").eqNullSafe(len(self.types)).alias("_well_formed"),
            *[
                csv_text.unwrap(get("_fields", index)).alias(f"_{name}")
                for index, name in enumerate(self.types)
            ],
        )
        parsed_df = raw_fields_df.withColumns(
            {
                name: csv_text.parse(col(f"_{name}"), dtype)
                for name, dtype in self.types.items()
            }
        )
        parse_failures = [isnull(name) & isnotnull(f"_{name}") for name in self.types]
        status = (
            when(~col("_well_formed"), "bad_shape")
            .when(reduce(or_, parse_failures), "bad_number")
            .when(reduce(or_, map(isnull, self.keys), lit(False)), "missing_key")
            .otherwise("ok")
        )
        return parsed_df.select(
            *passthrough_columns, status.alias("verdict"), *self.types
        )

    def accepted(self, validated_df: DataFrame) -> DataFrame:
        """Return the valid lines as typed rows with their lineage columns."""
        return validated_df.filter("verdict = 'ok'").select(*LINE_COLUMNS, *self.types)

    def rejected(self, validated_df: DataFrame) -> DataFrame:
        """Return the invalid lines with their raw text and rejection reason."""
        return validated_df.filter("verdict != 'ok'").select(
            *LINE_COLUMNS, "line_text", "verdict"
        )

    def load(
        self, lines: DataFrame, table_path: str, quarantine_path: str
    ) -> list[DataFrame]:
        """Overwrite the table with valid rows and the quarantine with invalid ones; return both."""
        validated_df = self.check(lines).persist()
        try:
            return run_in_parallel(
                lines.sparkSession,
                lambda: replace_table(self.accepted(validated_df), table_path),
                lambda: replace_table(self.rejected(validated_df), quarantine_path),
            )
        finally:
            validated_df.unpersist()
