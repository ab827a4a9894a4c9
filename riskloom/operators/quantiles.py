"""Exact quantiles of many columns at once, without collecting any column on a single node.

A *distribution* is a table of value counts and their ranks in sorted order. Each quantile is then
an ordinary aggregate over that table, grouped by ``position``.

To look up a few ranks, `column_statistics` first brackets them with a sketch. Only values inside
the brackets are shuffled and ranked; each interval between brackets is collapsed into one row. If
the exact counts show that a bracket missed its target rank, the brackets are widened.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    bool_or,
    ceil,
    col,
    count,
    exists,
    expr,
    floor,
    lit,
    when,
)

from riskloom.functions import sql_text
from riskloom.functions.scalar import array_literal
from riskloom.operators.columns import melt_numeric, with_all_positions
from riskloom.operators.ranking import running_totals
from riskloom.operators.sketches import TASK_GROUP

SKETCH_SIZE = 2048
GRID_STEPS = 500
# Bracket half-width as a fraction of a column's values; twice the sketch's typical rank error.
BRACKET_MARGIN = 0.003


def cell_distribution(
    melted_df: DataFrame,
    num_columns: int,
    edges: Sequence[Sequence[float]] | None = None,
) -> DataFrame:
    """Return one row per ``position`` and distinct ``value``, plus a null row for each position.

    Each value occupies ``copies`` consecutive ranks, starting at the 0-based ``first_rank``.
    ``value_count`` and ``null_count`` are totals for the whole column.

    `edges` lists each position's brackets as sorted, alternating starts and exclusive ends. Values
    between brackets collapse into one row with their min (``value``), ``mean`` and max (``highest``).
    """
    value = group_key = col("value")
    if max_edges := max(map(len, edges or [[]])):
        padded_edges = [
            edge
            for col_edges in edges
            for edge in (*col_edges, *[math.inf] * (max_edges - len(col_edges)))
        ]
        edge_array = array_literal(padded_edges, "double")
        offset = col("position") * max_edges
        interval_index = sum(
            (value >= edge_array[offset + i]).cast("int") for i in range(max_edges)
        )
        melted_df = melted_df.withColumn("stretch", interval_index)
        group_key = when(col("stretch") % 2 == 1, value)
    counts_df = (
        with_all_positions(
            melted_df.withColumns({"key": group_key, "is_cell": lit(True)}), num_columns
        )
        .groupBy("position", "key", *["stretch"] * bool(max_edges))
        .agg(
            count("is_cell").alias("cells"),
            count(value).alias("copies"),
            F.min(value).alias("value"),
            avg(value).alias("mean"),
            F.max(value).alias("highest"),
        )
        .drop("key", "stretch")
    )
    ranked_df = running_totals(
        counts_df, ["position"], [asc("value")], ["cells", "copies"]
    )
    return ranked_df.selectExpr(
        "position",
        "value",
        "IF(value = highest, value, mean) AS mean",
        "highest",
        "copies",
        "copies_through - copies AS first_rank",
        "copies_total AS value_count",
        "cells_total - copies_total AS null_count",
    )


def column_statistics(
    df: DataFrame, columns: Sequence[str], ranks: Sequence[Column], **aggregates: Column
) -> dict[str, Row]:
    """Aggregate each numeric column's distribution, keyed by column name in input order.

    The aggregates may look up the values at `ranks` and one rank before or after each.
    """
    sketches, margin = _collect_quantile_sketches(df, columns, ranks), BRACKET_MARGIN
    first_rank = col("first_rank")
    is_collapsed = col("value") < col("highest")
    has_target_rank = exists(
        array(*ranks),
        lambda rank: rank.between(first_rank - 1, first_rank + col("copies")),
    )
    while True:
        edges = [_bracket_edges(sketch, margin) for sketch in sketches]
        distribution_df = cell_distribution(
            melt_numeric(df, columns), len(columns), edges
        )
        rows = aggregate_per_column(
            distribution_df,
            missed=bool_or(is_collapsed & has_target_rank),
            **aggregates,
        ).collect()
        if not any(row.missed for row in rows):
            return {
                columns[row.position]: row
                for row in sorted(rows, key=lambda row: row[0])
            }
        margin = 8 * margin + 1 / GRID_STEPS


def _collect_quantile_sketches(
    df: DataFrame, columns: Sequence[str], ranks: Sequence[Column]
) -> list[Row]:
    """Collect each column's ``value_count``, target ``ranks`` and approximate quantile ``grid``."""
    if not columns:
        return []
    summaries_sql = sql_text.array(
        f"struct(count({value_sql}) AS cells, kll_sketch_agg_double({value_sql}, {SKETCH_SIZE}) AS sketch)"
        for value_sql in map(sql_text.number, columns)
    )
    probabilities_sql = sql_text.array(
        sql_text.literal(step / GRID_STEPS) for step in range(GRID_STEPS + 1)
    )
    grid_sql = f"IF(value_count > 0, kll_sketch_get_quantile_double(sketch, {probabilities_sql}), NULL) AS grid"
    sketches_df = (
        df.groupBy(expr(TASK_GROUP))
        .agg(count("*").alias("rows"), expr(summaries_sql).alias("parts"))
        .selectExpr("rows", "posexplode(parts) AS (position, part)")
        .groupBy("position")
        .agg(
            expr("sum(part.cells) AS value_count"),
            expr("sum(rows - part.cells) AS null_count"),
            expr("kll_merge_agg_double(part.sketch) AS sketch"),
        )
        .select("position", "value_count", array(*ranks).alias("ranks"), expr(grid_sql))
    )
    return sorted(sketches_df.collect(), key=lambda row: row.position)


def _bracket_edges(sketch: Row, margin: float) -> list[float]:
    value_count, edges = sketch.value_count, []
    for rank in sorted(sketch.ranks) if value_count else ():
        first_step = math.floor(((rank - 1) / value_count - margin) * GRID_STEPS)
        last_step = math.ceil(((rank + 2) / value_count + margin) * GRID_STEPS)
        low, high = (
            sketch.grid[min(max(step, 0), GRID_STEPS)]
            for step in (first_step, last_step)
        )
        if edges and low <= edges[-1]:
            edges.pop()
        else:
            edges.append(low)
        # If the nearby grid points have only two distinct values, both are likely heavily tied.
        nearby_values = sketch.grid[
            max(2 * first_step - last_step, 0) : max(2 * last_step - first_step + 1, 0)
        ]
        if (
            margin <= BRACKET_MARGIN
            and edges[-1] <= low < high
            and len(set(nearby_values)) == 2
        ):
            edges += [math.nextafter(low, math.inf), high]
        edges.append(math.nextafter(high, math.inf))
    return edges


def aggregate_per_column(values: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate a distribution by ``position``, retaining ``value_count`` and ``null_count``."""
    return values.groupBy("position", "value_count", "null_count").agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )


def value_at_rank(rank: Column) -> Column:
    """Return an aggregate for the value at a 0-based rank; null if negative, the max past the end."""
    return F.max(when(col("first_rank") <= rank, col("value")))


def nearest_rank(q: float) -> Column:
    """Compute ``floor((n - 1) q + 0.5)`` with integer arithmetic, so halves always round up."""
    numerator, denominator = Fraction(q).limit_denominator(100_000).as_integer_ratio()
    return expr(
        f"((value_count - 1) * {2 * numerator} + {denominator}) DIV {2 * denominator}"
    )


def nearest_quantile(q: float) -> Column:
    """Return an aggregate for the observed value nearest to quantile `q`, without interpolation."""
    return value_at_rank(nearest_rank(q))


def linear_quantile(q: float) -> Column:
    """Return an aggregate for quantile `q`, linearly interpolated at rank ``(n - 1) q``."""
    rank = (col("value_count") - 1) * q
    lower = value_at_rank(floor(rank))
    upper = value_at_rank(ceil(rank))
    return lower + (upper - lower) * (rank - floor(rank))


def quartiles(
    df: DataFrame, columns: Sequence[str], **extra_aggregates: Column
) -> dict[str, Row]:
    """Compute interpolated ``q1``, ``median`` and ``q3`` per column, plus any `extra_aggregates`."""
    probabilities = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    aggregates = {name: linear_quantile(q) for name, q in probabilities.items()}
    ranks = list(map(nearest_rank, probabilities.values()))
    return column_statistics(df, columns, ranks, **aggregates, **extra_aggregates)
