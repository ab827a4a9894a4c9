"""Feature analysis against a binary label, and class weights for imbalanced data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, expr, when

from riskloom.functions.sql_text import quote
from riskloom.operators import metrics
from riskloom.operators.columns import (
    with_column_names,
    melt_numeric,
    melt_text,
    with_all_positions,
)
from riskloom.operators.ranking import running_totals


def _count_labels(long_df: DataFrame, label: str) -> DataFrame:
    return long_df.groupBy("position", "value").agg(
        count("*").alias("row_count"), count_if(col(label) == 1).alias("positive_count")
    )


def _with_positive_rate(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    rates_df = counts.withColumn(
        "positive_rate", col("positive_count") / col("row_count")
    )
    return with_column_names(rates_df, columns)


def rate_by_category(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute the positive rate per category of each string column, including null."""
    counts = _count_labels(melt_text(df, columns, [label]), label)
    return _with_positive_rate(counts.withColumnRenamed("value", "category"), columns)


def with_deciles(counts: DataFrame) -> DataFrame:
    """Add ``decile`` to a DataFrame with a ``row_count`` per ``position`` and distinct ``value``.

    Deciles run from 1 to 10 based on the fraction of smaller values, so ties share a decile. Nulls
    are assigned decile 0.
    """
    non_null_counts = counts.withColumn(
        "_present", expr("IF(value IS NULL, 0L, row_count)")
    )
    cumulative_df = running_totals(
        non_null_counts, ["position"], [asc("value")], ["_present"]
    )
    decile_expr = "IF(value IS NULL, 0, 10 * (_present_through - _present) DIV _present_total + 1)"
    return cumulative_df.selectExpr(*counts.columns, f"int({decile_expr}) AS decile")


def rate_by_decile(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute the positive rate per non-empty decile of each numeric column."""
    value_counts = with_deciles(
        _count_labels(melt_numeric(df, columns, [label]), label)
    )
    decile_counts = value_counts.groupBy("position", "decile").agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("row_count").alias("row_count"),
        F.sum("positive_count").alias("positive_count"),
    )
    return _with_positive_rate(decile_counts, columns)


def auc_by_feature(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute the univariate ROC-AUC of each numeric column, using its values as scores."""
    scores_df = melt_numeric(df, columns, [label]).toDF("label", "position", "score")
    auc_df = metrics.roc_auc(with_all_positions(scores_df, len(columns)), ["position"])
    result_df = auc_df.selectExpr(
        "position", "positives + negatives AS value_count", "roc_auc"
    )
    return with_column_names(result_df, columns)


def auc_by_segment(
    df: DataFrame, columns: Sequence[str], score: str, label: str
) -> DataFrame:
    """Compute the ROC-AUC of `score` per category of each string column, including null."""
    long_df = melt_text(df.filter(col(score).isNotNull()), columns, [score, label])
    auc_df = metrics.roc_auc(
        long_df.toDF("score", "label", "position", "category"), ["position", "category"]
    )
    return with_column_names(auc_df, columns)


def balanced_weights(negatives: float, positives: float) -> tuple[float, float]:
    """Return (negative, positive) weights that give each non-empty class the same total weight."""
    num_classes = (negatives > 0) + (positives > 0)
    return tuple(
        (negatives + positives) / (num_classes * class_size) if class_size else 1.0
        for class_size in (negatives, positives)
    )


def with_class_weights(df: DataFrame, label: str, positive_weight: float) -> DataFrame:
    """Add three weight columns: balanced, fixed positive weight and negative-to-positive ratio."""
    negatives, positives = df.selectExpr(
        f"count_if({quote(label)} = 0)", f"count_if({quote(label)} = 1)"
    ).first()
    weights = {
        "balanced_weight": balanced_weights(negatives, positives),
        "fixed_weight": (1.0, float(positive_weight)),
        "ratio_weight": (1.0, negatives / max(positives, 1)),
    }
    return df.withColumns(
        {
            name: when(col(label) == 1, pos_weight).otherwise(neg_weight)
            for name, (neg_weight, pos_weight) in weights.items()
        }
    )
