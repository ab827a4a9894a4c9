"""Exact summaries of numeric columns: descriptive statistics, histograms, box plots, tail counts.

Broadcast tables in this module have one row per input column, regardless of the input row count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, stddev_samp, when

from riskloom.functions import sql_text
from riskloom.functions.scalar import array_literal
from riskloom.operators.columns import (
    with_column_names,
    melt_numeric,
    numeric_columns,
    with_all_positions,
)
from riskloom.operators.quantiles import (
    column_statistics,
    nearest_quantile,
    nearest_rank,
    quartiles,
)
from riskloom.sources.tables import local_table

WHISKER_IQR_MULTIPLIER = 1.5
# Prevents rounding error from misclassifying values exactly on a bin edge or Tukey fence.
EDGE_TOLERANCE = 1e-9


def _statistics_to_df(
    df: DataFrame, statistics: Mapping[str, Row | dict], schema: str
) -> DataFrame:
    """Convert per-column statistics to a DataFrame of ``position`` plus the fields in `schema`."""
    names = ["position", *(field.split()[0] for field in schema.split(","))]
    rows = [
        [column_stats[name] for name in names] for column_stats in statistics.values()
    ]
    return local_table(df.sparkSession, rows, f"position int, {schema}")


def _describe_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    quantile_aggs = {
        f"q{percent}": nearest_quantile(percent / 100) for percent in (25, 50, 75)
    }
    quartile_stats = quartiles(df, columns, **quantile_aggs)
    # Center on the median to preserve precision for large values with low variance.
    center = array_literal([row.q50 for row in quartile_stats.values()], "double")[
        col("position")
    ]
    basic_aggs = {
        # Clamp the mean to [min, max] so it is exact for a constant column.
        "mean": expr("least(greatest(avg(value), min(value)), max(value))"),
        "std": stddev_samp(col("value") - center),
        "min_value": F.min("value"),
        "max_value": F.max("value"),
    }
    aggregates = [aggregate.alias(name) for name, aggregate in basic_aggs.items()]
    moments = melt_numeric(df, columns).groupBy("position").agg(*aggregates).collect()
    stats = {
        name: dict.fromkeys(basic_aggs) | row.asDict()
        for name, row in quartile_stats.items()
    }
    for row in moments:
        stats[columns[row.position]] |= row.asDict()
    double_fields = ", ".join(
        f"{name} double" for name in (*basic_aggs, *quantile_aggs, "median")
    )
    stats_df = _statistics_to_df(
        df, stats, f"value_count long, null_count long, {double_fields}"
    )
    return with_column_names(stats_df, columns)


def _describe_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    fields = (
        "value_count: bigint, null_count: bigint, min_text: string, max_text: string"
    )
    summaries = sql_text.array(
        f"struct(count({name}), count(*) - count({name}), string(min({name})), string(max({name})))"
        for name in map(sql_text.quote, columns)
    )
    array_df = df.agg(
        expr(f"CAST({summaries} AS array<struct<{fields}>>) AS summaries")
    )
    stats_df = array_df.selectExpr("posexplode(summaries) AS (position, summary)")
    return with_column_names(stats_df.select("position", "summary.*"), columns)


def describe(df: DataFrame) -> DataFrame:
    """Summarize each column: counts, plus moments and quartiles if numeric, else min/max as text."""
    numeric_cols = numeric_columns(df)
    other_cols = [name for name in df.columns if name not in numeric_cols]
    return (
        _describe_numeric_columns(df, numeric_cols)
        .unionByName(_describe_text_columns(df, other_cols), allowMissingColumns=True)
        .select(
            *("column_name", "value_count", "null_count", "mean", "std", "min_value"),
            *("q25", "q50", "q75", "max_value", "median", "min_text", "max_text"),
        )
    )


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 50) -> DataFrame:
    """Count values in equal-width bins, including empty bins; a constant column has one bin."""
    long_df = melt_numeric(df, columns).filter("value IS NOT NULL")
    min_max_rows = (
        long_df.groupBy("position").agg(F.min("value"), F.max("value")).collect()
    )
    ranges_df = local_table(
        df.sparkSession, min_max_rows, "position int, low double, high double"
    )
    bin_expr = f"floor({bins} * (value - low) / (high - low) + {EDGE_TOLERANCE}D) + 1"
    range_cols = ("position", "low", "high")
    binned_df = long_df.join(broadcast(ranges_df), "position").selectExpr(
        *range_cols,
        f"int(IF(high > low, least({bins}, {bin_expr}), 1)) AS bin",
        "1L AS cells",
    )
    all_bins_df = ranges_df.selectExpr(
        *range_cols, f"explode(sequence(1, IF(high > low, {bins}, 1)))", "0L"
    )
    counts = (
        binned_df.union(all_bins_df)
        .groupBy(*range_cols, "bin")
        .agg(F.sum("cells").alias("row_count"))
    )
    histogram_df = counts.selectExpr(
        "position",
        "bin",
        f"low + (bin - 1) * (high - low) / {bins} AS bin_low",
        f"low + bin * (high - low) / {bins} AS bin_high",
        "row_count",
    )
    return with_column_names(histogram_df, columns)


def _broadcast_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return broadcast(
        _statistics_to_df(
            df, quartiles(df, columns), "q1 double, median double, q3 double"
        )
    )


def _outlier_side() -> Column:
    """Return 'low' or 'high' for a value outside its column's Tukey fences, otherwise null."""
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    margin = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    too_low = q1 - margin - value > EDGE_TOLERANCE
    too_high = value - (q3 + margin) > EDGE_TOLERANCE
    return when(too_low, "low").when(too_high, "high")


def box_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers (min/max within the 1.5 IQR fences) and outlier counts per column."""
    stats_df = (
        with_all_positions(melt_numeric(df, columns), len(columns))
        .join(_broadcast_quartiles(df, columns), "position")
        .withColumn("side", _outlier_side())
        .groupBy("position", "q1", "median", "q3")
        .agg(
            expr("min(IF(side IS NULL, value, NULL)) AS whisker_low"),
            expr("max(IF(side IS NULL, value, NULL)) AS whisker_high"),
            expr("count_if(side = 'low') AS low_outliers"),
            expr("count_if(side = 'high') AS high_outliers"),
        )
    )
    return with_column_names(stats_df, columns)


def box_outliers(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return every value that `box_stats` counts as an outlier, with its ``side``."""
    outliers_df = (
        melt_numeric(df, columns, [key])
        .join(_broadcast_quartiles(df, columns), "position")
        .select(key, "position", "value", _outlier_side().alias("side"))
        .filter("side IS NOT NULL")
    )
    return with_column_names(outliers_df, columns)


def tail_bounds(
    df: DataFrame, columns: Sequence[str], lower: float, upper: float
) -> DataFrame:
    """Compute two nearest-rank quantiles per column and count the values strictly outside them."""
    start_rank = col("first_rank")
    end_rank = col("first_rank") + col("copies")
    has_values = col("copies") > 0
    below = F.sum(
        when(has_values & (end_rank <= nearest_rank(lower)), col("copies")).otherwise(0)
    )
    above = F.sum(
        when(has_values & (start_rank > nearest_rank(upper)), col("copies")).otherwise(
            0
        )
    )
    bounds = column_statistics(
        df,
        columns,
        [nearest_rank(lower), nearest_rank(upper)],
        lower_bound=nearest_quantile(lower),
        upper_bound=nearest_quantile(upper),
        below_count=below,
        above_count=above,
    )
    fields = (
        "lower_bound double, upper_bound double, below_count long, above_count long"
    )
    return with_column_names(
        _statistics_to_df(df, bounds, f"value_count long, {fields}"), columns
    )
