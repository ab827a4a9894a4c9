"""Data profiling: shape, row previews, duplicates, missing values and class distribution."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    create_map,
    desc,
    expr,
    inline,
    lit,
    row_number,
    when,
)

from riskloom.functions import sql_text
from riskloom.functions.scalar import array_literal, percent
from riskloom.operators.columns import with_column_names, numeric_columns, melt_text
from riskloom.operators.ranking import top_n_per_group

WIDE_TABLE_COLUMNS = 32
MAX_CANDIDATE_HASHES = 10_000


def shape(df: DataFrame) -> DataFrame:
    """Return one row per data type, with its column count and the total column and row counts."""
    dtypes = Counter(dtype.removesuffix("_ntz") for _, dtype in df.dtypes)
    counts = [
        {"dtype": dtype, "dtype_columns": n} for dtype, n in sorted(dtypes.items())
    ]
    return df.selectExpr("count(*) AS row_count").select(
        inline(array_literal(counts, "struct<dtype: string, dtype_columns: int>")),
        lit(len(df.columns)).alias("column_count"),
        "row_count",
    )


def preview(df: DataFrame, key: str, rows: int = 5) -> DataFrame:
    """Return the first rows in `key` order, unpivoted to one output row per cell."""
    numeric_names = set(numeric_columns(df))
    cell_exprs = [
        (
            f"named_struct('number_value', {sql_text.number(name)}, 'text_value', string(NULL))"
            if name in numeric_names
            else f"named_struct('number_value', double(NULL), 'text_value', string({quoted}))"
        )
        for name, quoted in zip(df.columns, map(sql_text.quote, df.columns))
    ]
    head_df = (
        df.orderBy(key)
        .limit(rows)
        .selectExpr(
            f"row_number() OVER (ORDER BY {sql_text.quote(key)}) AS row_no",
            f"{sql_text.array(cell_exprs)} AS cells",
        )
    )
    melted_df = head_df.selectExpr(
        "row_no", "posexplode_outer(cells) AS (position, cell)"
    )
    return with_column_names(
        melted_df.select("row_no", "position", "cell.*"), df.columns
    )


def _find_duplicate_candidates(df: DataFrame) -> DataFrame:
    """Return a superset of the duplicates: rows with a repeated hash, or all if too many repeat."""
    row_hash = f"xxhash64({', '.join(map(sql_text.quote, df.columns))})"
    repeated_hashes_df = df.groupBy(expr(row_hash)).count().filter("count > 1")
    candidate_hashes = [
        f"{row[0]}L" for row in repeated_hashes_df.take(MAX_CANDIDATE_HASHES + 1)
    ]
    if len(candidate_hashes) > MAX_CANDIDATE_HASHES:
        return df
    return df.filter(
        f"{row_hash} IN ({', '.join(candidate_hashes)})"
        if candidate_hashes
        else "false"
    )


def duplicates(df: DataFrame) -> DataFrame:
    """Return a one-row count of exact duplicate rows, including their first occurrences.

    Wide tables are prefiltered on an 8-byte row hash, which usually avoids shuffling full rows.
    """
    candidates_df = df
    row_count_sql = "coalesce(sum(_copies), 0)"
    if len(df.columns) >= WIDE_TABLE_COLUMNS:
        candidates_df = _find_duplicate_candidates(df)
        row_count_sql = f"{df.count()}L"
    counts_df = candidates_df.groupBy(*map(sql_text.quote, df.columns)).agg(
        F.count("*").alias("_copies")
    )
    totals_df = counts_df.selectExpr(
        f"{row_count_sql} AS row_count",
        "coalesce(sum(IF(_copies > 1, _copies, 0)), 0) AS duplicate_count",
    )
    return totals_df.withColumn(
        "duplicate_pct", percent(col("duplicate_count"), col("row_count"))
    )


def missing_counts(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count rows and nulls per group and non-grouping column. Supports streaming DataFrames."""
    columns = [name for name in df.columns if name not in group_by]
    non_null_counts = sql_text.array(
        f"count({sql_text.quote(name)})" for name in columns
    )
    counts_df = df.groupBy(*group_by).agg(
        expr("count(*) AS row_count"), expr(f"{non_null_counts} AS filled")
    )
    melted_df = counts_df.selectExpr(
        *group_by, "posexplode_outer(filled) AS (position, filled)", "row_count"
    )
    null_count = col("row_count") - col("filled")
    null_stats = {
        "missing_count": null_count,
        "missing_pct": percent(null_count, col("row_count")),
    }
    return melted_df.withColumns(null_stats).drop("filled")


def missing_profile(df: DataFrame) -> DataFrame:
    """Count nulls per column and rank the columns that have any, breaking ties by schema order."""
    has_nulls = col("missing_count") > 0
    rank_window = Window.orderBy(desc("missing_count"), "position")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = missing_counts(df).select(
        "position",
        "missing_count",
        "missing_pct",
        when(has_nulls, row_number().over(rank_window)).alias("missing_rank"),
        count_if(has_nulls).over(full_window).cast("int").alias("columns_affected"),
    )
    return with_column_names(ranked_df, df.columns)


def class_distribution(
    df: DataFrame, label: str, names: Mapping[int, str]
) -> DataFrame:
    """Return each class's display name (``label``), row count and percentage of all rows."""
    display_names = create_map(*[lit(item) for pair in names.items() for item in pair])
    counts_df = df.groupBy(label).agg(F.count("*").alias("row_count"))
    return counts_df.select(
        label,
        display_names[col(label).cast("int")].alias("label"),
        "row_count",
        percent(col("row_count"), F.sum("row_count").over(Window.partitionBy())).alias(
            "pct"
        ),
    )


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``row_count`` per ``position`` and ``category``, treating null as its own category."""
    melted_df = melt_text(df, columns).withColumnRenamed("value", "category")
    return melted_df.groupBy("position", "category").agg(
        F.count("*").alias("row_count")
    )


def top_categories(df: DataFrame, columns: Sequence[str], count: int = 10) -> DataFrame:
    """Return the most frequent values per string column. Ties sort ascending, nulls last."""
    order_by = [desc("row_count"), asc_nulls_last("category")]
    top_df = top_n_per_group(
        category_counts(df, columns), ["position"], order_by, count, "value_rank"
    )
    return with_column_names(
        top_df.select("position", "value_rank", "category", "row_count"), columns
    )
