"""Exact binary classification metrics.

The operators take a DataFrame with a ``score`` and a 0/1 ``label`` and evaluate all `by` groups at
once. Rows are unweighted and null scores are ignored. Rows are pre-aggregated by distinct score,
so ties add no overhead and no group has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, explode, expr, lit

from riskloom.functions.scalar import array_literal, ratio_or_zero
from riskloom.operators.columns import with_all_positions
from riskloom.operators.ranking import running_totals

CUTOFF = 0.5


def threshold_counts(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute cumulative class counts per group and distinct score (``threshold``).

    ``pos`` and ``neg`` count rows at the threshold, ``tp`` and ``fp`` count rows at or above it, and
    ``positives`` and ``negatives`` are group totals. Null scores produce one row that adds nothing
    to the counts, which preserves groups that have no scores.
    """
    counts = scores_df.groupBy(*by, col("score").alias("threshold")).agg(
        expr("count_if(label = 1 AND score IS NOT NULL) AS pos"),
        expr("count_if(label = 0 AND score IS NOT NULL) AS neg"),
    )
    totals = running_totals(counts, by, [desc("threshold")], ["pos", "neg"])
    return totals.withColumnsRenamed(
        {
            "pos_through": "tp",
            "neg_through": "fp",
            "pos_total": "positives",
            "neg_total": "negatives",
        }
    )


def _roc_auc() -> Column:
    """Build the ROC-AUC aggregate: the fraction of concordant pairs, with ties counting as half."""
    return expr(
        "try_divide(sum(neg * (tp - pos / 2)), double(sum(pos)) * sum(neg)) AS roc_auc"
    )


def _confusion_counts(score: str, pos: str, neg: str, cutoff: float) -> list[Column]:
    outcomes = {
        "tp": (">", pos),
        "fp": (">", neg),
        "fn": ("<=", pos),
        "tn": ("<=", neg),
    }
    return [
        expr(f"sum(IF({score} {comparison} {cutoff!r}D, {count_expr}, 0)) AS {name}")
        for name, (comparison, count_expr) in outcomes.items()
    ]


def _with_rates(confusion_df: DataFrame) -> DataFrame:
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return confusion_df.withColumns(
        {
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def roc_auc(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute class counts and ROC-AUC; the AUC is null if either class is absent."""
    class_counts = F.sum("pos").alias("positives"), F.sum("neg").alias("negatives")
    return threshold_counts(scores_df, by).groupBy(*by).agg(*class_counts, _roc_auc())


def confusion_metrics(
    scores_df: DataFrame, by: Sequence[str], cutoff: float = CUTOFF
) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1, predicting positive above `cutoff`."""
    confusion_aggs = _confusion_counts("score", "label", "1 - label", cutoff)
    return _with_rates(scores_df.groupBy(*by).agg(*confusion_aggs))


def evaluate(
    scores_df: DataFrame, by: Sequence[str], cutoff: float = CUTOFF
) -> DataFrame:
    """Compute ROC-AUC and the `confusion_metrics` columns in a single scan of the scores."""
    confusion_aggs = _confusion_counts("threshold", "pos", "neg", cutoff)
    return _with_rates(
        threshold_counts(scores_df, by).groupBy(*by).agg(_roc_auc(), *confusion_aggs)
    )


def roc_pr_curves(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ROC and precision-recall curves, one point per distinct score; recall is ``tpr``."""
    counts = threshold_counts(scores_df.filter("score IS NOT NULL"), by)
    return counts.selectExpr(
        *by,
        "threshold",
        "tp",
        "fp",
        "try_divide(tp, positives) AS tpr",
        "try_divide(fp, negatives) AS fpr",
        "try_divide(tp, tp + fp) AS precision",
    )


def operating_points(
    scores_df: DataFrame, model_col: str, cutoff: float = CUTOFF
) -> DataFrame:
    """Compute confusion counts and rates per model and threshold, with the model's ``roc_auc``.

    Rows of ``kind`` 'curve' predict positive at or above each distinct score. One 'confusion' row
    per model predicts positive strictly above `cutoff`.
    """
    counts = threshold_counts(scores_df.filter("score IS NOT NULL"), [model_col])
    confusion_aggs = _confusion_counts("threshold", "pos", "neg", cutoff)
    totals = counts.groupBy(model_col).agg(_roc_auc(), *confusion_aggs)
    fn_tn_exprs = "positives - tp AS fn", "negatives - fp AS tn"
    curve_df = counts.selectExpr(
        model_col, "'curve' AS kind", "threshold", "tp", "fp", *fn_tn_exprs
    )
    cutoff_df = totals.select(
        model_col, lit("confusion"), lit(cutoff), "tp", "fp", "fn", "tn"
    )
    rates = {
        "tpr": expr("try_divide(tp, tp + fn)"),
        "fpr": expr("try_divide(fp, fp + tn)"),
        "precision": ratio_or_zero(col("tp"), col("tp") + col("fp")),
    }
    auc_df = broadcast(totals.select(model_col, "roc_auc"))
    return curve_df.union(cutoff_df).withColumns(rates).join(auc_df, model_col)


def cutoffs_at_fpr_caps(
    scores_df: DataFrame, by: Sequence[str], caps_pct: Sequence[int]
) -> DataFrame:
    """Find the highest cutoff that maximizes recall within each false positive rate cap.

    Scores at or above the cutoff are predicted positive. If no cutoff satisfies the cap,
    ``threshold`` is null and all rows are predicted negative.
    """
    within_cap = "threshold IS NOT NULL AND 100 * fp <= cap_pct * negatives"
    # Retain each group's last row so the group stays in the result when no cutoff meets the cap.
    is_last_row = "tp = positives AND fp = negatives"
    best_df = (
        threshold_counts(scores_df, by)
        .withColumn("cap_pct", explode(array_literal(caps_pct, "int")))
        .filter(f"({within_cap}) OR ({is_last_row})")
        .groupBy(*by, "cap_pct", "positives", "negatives")
        .agg(expr(f"max(IF({within_cap}, struct(tp, threshold, fp), NULL)) AS best"))
    )
    return best_df.selectExpr(
        *by,
        "cap_pct",
        "best.threshold",
        "coalesce(best.tp, 0) AS tp",
        "coalesce(best.fp, 0) AS fp",
        "positives - coalesce(best.tp, 0) AS fn",
        "negatives - coalesce(best.fp, 0) AS tn",
    )


def leaderboard(scores_df: DataFrame, model_count: int) -> DataFrame:
    """Rank models by ROC-AUC on the 'valid' ``split``, returning one row per model ``position``.

    Ties are broken by lowest position. The ``y_test`` columns hold the validation metrics.
    """
    metrics_df = evaluate(scores_df, ["position", "split"]).select(
        "position", "split", "f1", "roc_auc"
    )
    leaderboard_df = (
        with_all_positions(metrics_df, model_count)
        .groupBy("position")
        .agg(
            expr("coalesce(max(IF(split = 'train', f1, NULL)), 0) AS y_train_f1_score"),
            expr("coalesce(max(IF(split = 'valid', f1, NULL)), 0) AS y_test_f1_score"),
            expr("max(IF(split = 'train', roc_auc, NULL)) AS y_train_roc"),
            expr("max(IF(split = 'valid', roc_auc, NULL)) AS y_test_roc"),
        )
    )
    rank_expr = "row_number() OVER (ORDER BY y_test_roc DESC NULLS LAST, position)"
    return leaderboard_df.withColumn("place", expr(rank_expr)).withColumn(
        "is_best", col("place") == 1
    )
