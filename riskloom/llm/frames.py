"""Column expressions and DataFrame helpers shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    transform,
    translate,
)

from riskloom.llm.arrays import slices_by_weight
from riskloom.runtime import ScratchTable

SLICE_SIZE = 1 << 21
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating `value` once even if used in a higher-order function."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, overwriting columns with the same names."""
    temp_col = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def bounded_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Split Arrow batches of strings or lists into slices of bounded total length."""
    for batch in batches:
        length_fn = (
            pc.list_value_length if pa.types.is_nested(batch.type) else pc.binary_length
        )
        for row_slice in slices_by_weight(
            length_fn(batch).fill_null(0).to_numpy(), SLICE_SIZE
        ):
            yield batch[row_slice]


def sliced_udf(function: Callable[[pa.Array], pa.Array], return_type: str) -> Callable:
    """Wrap `function` in an Arrow UDF that calls it on bounded slices of strings or lists."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(function, bounded_slices(batches))

    # Mark the UDF nondeterministic so a filter on its result does not evaluate it again.
    return arrow_udf(apply_to_slices, return_type).asNondeterministic()


def stored(df: DataFrame) -> ScratchTable:
    """Materialize `df` as a scratch table and clean up its shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return ScratchTable(df)
    finally:
        conf.set(SHUFFLE_CLEANUP, previous_value)
