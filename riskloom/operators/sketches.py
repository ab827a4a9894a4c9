"""Approximate statistics with error bounds, for tables with too many distinct values to shuffle.

Each task builds a sketch of its own rows. Sketches are merged in a two-level tree aggregation, so
no single task has to merge them all.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    kll_sketch_agg_double,
    lit,
    posexplode,
    when,
)

from riskloom.functions import sql_text
from riskloom.functions.scalar import array_literal
from riskloom.operators.columns import (
    with_column_names,
    melt_numeric,
    with_all_positions,
)

# A frequent-items sketch's count error is at most this factor times (rows / tracked items).
FREQUENT_ITEMS_ERROR = 3.5
# A KLL sketch of size k has a rank error of about 1/k; in practice it never reaches 8/k.
QUANTILE_ERROR = 8
TASK_GROUP = "spark_partition_id() DIV 512"


def _sketch_quantiles(
    melted_df: DataFrame, probabilities: Sequence[float], rank_error: float
) -> DataFrame:
    sketch_size = math.ceil(QUANTILE_ERROR / rank_error)
    sketches_df = (
        melted_df.groupBy("position", expr(TASK_GROUP))
        .agg(
            count("value").alias("cells"),
            kll_sketch_agg_double("value", sketch_size).alias("part"),
        )
        .groupBy("position")
        .agg(
            F.sum("cells").alias("value_count"),
            expr("kll_merge_agg_double(part) AS sketch"),
        )
    )
    probabilities_sql = sql_text.array(map(sql_text.literal, probabilities))
    estimates_sql = f"IF(value_count > 0, kll_sketch_get_quantile_double(sketch, {probabilities_sql}), NULL)"
    return sketches_df.selectExpr(
        "position", "value_count", f"{estimates_sql} AS estimates"
    )


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return an observed value per column and probability ``q``, within `rank_error` in rank."""
    melted_df = with_all_positions(melt_numeric(df, columns), len(columns))
    quantiles_df = _sketch_quantiles(melted_df, probabilities, rank_error)
    exploded_df = quantiles_df.select(
        "*", posexplode(array_literal(probabilities, "double")).alias("place", "q")
    )
    estimates_df = exploded_df.selectExpr(
        "position", "q", "value_count", "estimates[place] AS estimate"
    )
    return with_column_names(estimates_df, columns)


def frequent_values(
    df: DataFrame, column: str, support: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Find the values with a relative frequency of at least `support` in one pass, ignoring nulls.

    Counts are accurate to within `error` times the non-null count. No value with a relative
    frequency below ``support - error`` is returned.
    """
    top_k = math.ceil(1 / (support - error))
    max_items_tracked = max(top_k, math.ceil(2 * FREQUENT_ITEMS_ERROR / error))
    quoted_column = sql_text.quote(column)
    sketch_sql = f"approx_top_k_accumulate({quoted_column}, {max_items_tracked})"
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(part, {max_items_tracked}), {top_k})"
    return (
        df.filter(f"{quoted_column} IS NOT NULL")
        .groupBy(expr(TASK_GROUP))
        .agg(count("*").alias("cells"), expr(f"{sketch_sql} AS part"))
        # Without a grouping key, Spark would try to merge the sketches of an empty table.
        .groupBy(lit("all"))
        .agg(F.sum("cells").alias("value_count"), expr(f"{top_k_sql} AS top"))
        .selectExpr("value_count", "inline(top)")
        .filter(col("count") >= (support - error / 2) * col("value_count"))
        .selectExpr("string(item) AS value", "value_count", "count AS estimated_count")
    )


def _with_bucket_lower_bound(
    melted_df: DataFrame, edges: Sequence[Sequence[float]]
) -> DataFrame:
    """Add ``cut``: the largest of the position's sorted `edges` that does not exceed ``value``."""
    size = 1 << max(map(len, edges)).bit_length()
    padded_edges = [
        [-math.inf, *col_edges, *[math.inf] * (size - 1 - len(col_edges))]
        for col_edges in edges
    ]
    edge_array = array_literal(
        [edge for col_edges in padded_edges for edge in col_edges], "double"
    )
    index = col("_place")
    indexed_df = melted_df.withColumn("_place", col("position") * size)
    # Unroll the binary search so that it stays within whole-stage codegen.
    for step in (size >> shift for shift in range(1, size.bit_length())):
        next_index = when(
            edge_array[index + step] <= col("value"), index + step
        ).otherwise(index)
        indexed_df = indexed_df.withColumn("_place", next_index)
    return indexed_df.withColumn("cut", edge_array[index]).drop("_place")


def approx_roc_auc(
    df: DataFrame, score_columns: Sequence[str], label: str, max_width: float = 0.002
) -> DataFrame:
    """Estimate ROC-AUC per score column, with lower and upper bounds at most `max_width` apart.

    Scores are bucketed at quantiles of the positive class. Only pairs in the same bucket, strictly
    between two edges, are uncertain, and no such bucket holds more than `max_width` of the positives.
    """
    melted_df = (
        melt_numeric(df, score_columns, [label])
        .toDF("label", "position", "value")
        .dropna()
    )
    num_steps = math.ceil(2 / max_width)
    probabilities = [step / num_steps for step in range(num_steps + 1)]
    quantiles_df = _sketch_quantiles(
        melted_df.filter("label = 1"), probabilities, max_width / 8
    )
    edges = {row.position: sorted(set(row.estimates)) for row in quantiles_df.collect()}
    bucketed_df = _with_bucket_lower_bound(
        melted_df, [edges.get(position, []) for position in range(len(score_columns))]
    )

    window_sql = "PARTITION BY position ORDER BY cut, above"
    counts_df = (
        with_all_positions(bucketed_df, len(score_columns))
        # Scores equal to an edge get their own bucket, in which all pairs are known ties.
        .groupBy("position", "cut", expr("value > cut AS above"))
        .agg(expr("count_if(label = 1) AS pos"), expr("count_if(label = 0) AS neg"))
        .selectExpr("*", f"sum(neg) OVER ({window_sql}) AS neg_through")
    )
    pair_count_sql = "double(sum(pos)) * sum(neg)"
    auc_df = counts_df.groupBy("position").agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        expr(
            f"try_divide(sum(pos * (neg_through - neg / 2)), {pair_count_sql}) AS auc_estimate"
        ),
        expr(
            f"try_divide(sum(IF(above, pos / 2 * neg, 0)), {pair_count_sql}) AS doubt"
        ),
    )
    bounds_df = auc_df.selectExpr(
        "* EXCEPT (doubt)",
        "IF(doubt > auc_estimate, 0, auc_estimate - doubt) AS auc_low",
        "IF(auc_estimate + doubt > 1, 1, auc_estimate + doubt) AS auc_high",
    )
    return with_column_names(bounds_df, score_columns, "score_name")
