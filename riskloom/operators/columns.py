"""Select columns by type and unpivot wide DataFrames to long format.

Multi-column statistics are grouped aggregates over the long format, so the number of Spark jobs
and the generated code size do not grow with the column count. Each row has the ``position`` of its
source column in the input list; `with_column_names` replaces it with the column name at the end.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType, NumericType, StringType

from riskloom.functions import sql_text
from riskloom.functions.scalar import array_literal


def _columns_of_type(
    df: DataFrame, types: tuple[type, ...], exclude: Iterable[str]
) -> list[str]:
    excluded = {name.lower() for name in exclude}
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, types) and field.name.lower() not in excluded
    ]


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the numeric and boolean column names in schema order."""
    return _columns_of_type(df, (NumericType, BooleanType), exclude)


def text_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the string column names in schema order."""
    return _columns_of_type(df, (StringType,), exclude)


def column_roles(df: DataFrame, key: str, label: str) -> dict[str, str]:
    """Map each column to its role: 'key', 'label', 'categorical' for strings, else 'numeric'."""
    explicit_roles = {key.lower(): "key", label.lower(): "label"}
    string_columns = set(text_columns(df))
    return {
        name: explicit_roles.get(
            name.lower(), "categorical" if name in string_columns else "numeric"
        )
        for name in df.columns
    }


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Raise ValueError if a required column is missing. Matching is case-insensitive, as in Spark."""
    existing = {name.lower() for name in df.columns}
    missing = [name for name in required if name.lower() not in existing]
    if missing:
        raise ValueError(f"{table_name} lacks the columns {', '.join(missing)}")


def melt(
    df: DataFrame, id_columns: Sequence[str], dtype: str, value_exprs: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and SQL expression: `id_columns`, ``position``, ``value``."""
    id_exprs = [sql_text.quote(name) for name in id_columns]
    array_df = df.selectExpr(
        *id_exprs, f"CAST({sql_text.array(value_exprs)} AS array<{dtype}>) AS _cells"
    )
    # The outer variant avoids a filter on the array size, which would build the array twice.
    explode = "posexplode_outer" if value_exprs else "posexplode"
    return array_df.selectExpr(*id_exprs, f"{explode}(_cells) AS (position, value)")


def melt_numeric(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    return melt(df, id_columns, "double", [sql_text.number(name) for name in columns])


def melt_text(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    return melt(df, id_columns, "string", [sql_text.quote(name) for name in columns])


def with_all_positions(df: DataFrame, position_count: int) -> DataFrame:
    """Add a null placeholder row per ``position`` so every group exists, even for empty input."""
    placeholder_df = df.sparkSession.range(position_count, numPartitions=1).selectExpr(
        "int(id) AS position"
    )
    return df.unionByName(placeholder_df, allowMissingColumns=True)


def with_column_names(
    df: DataFrame, columns: Sequence[str], alias: str = "column_name"
) -> DataFrame:
    """Replace ``position`` with the corresponding column name."""
    name = array_literal(columns, "string")[col("position")].alias(alias)
    return df.select(
        *[name if column == "position" else column for column in df.columns]
    )


def union_with_source(tables: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union tables by name, prepending their key as `source_column`; missing columns are null."""
    tagged_dfs = [
        df.selectExpr(
            f"{sql_text.literal(source)} AS {sql_text.quote(source_column)}", "*"
        )
        for source, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
