"""Evaluate how well external agency scores and individual features predict loan default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import labels, metrics, sketches
from riskloom.operators.columns import (
    with_column_names,
    melt_numeric,
    text_columns,
    with_all_positions,
)
from riskloom.operators.correlation import correlations
from riskloom.plans.history import HISTORY_COLUMNS, HistoryTables
from riskloom.plans.ingest import with_split
from riskloom.plans.layout import (
    LABEL,
    Outputs,
    read_labelled_applications,
    numeric_feature_columns,
)
from riskloom.sources.tables import replace_table

AGENCY_SCORES = ("ext_risk_1", "ext_risk_2", "ext_risk_3")
MOST_COMPLETE_SCORE = "ext_risk_2"
FALSE_POSITIVE_CAPS_PCT = (5, 10, 20)
RATE_COLUMN_RENAMES = {
    "positive_count": "default_count",
    "positive_rate": "default_rate",
}


def _unpivot_agency_scores(applications: DataFrame, *keep: str) -> DataFrame:
    cells = melt_numeric(applications, AGENCY_SCORES, [*keep, LABEL])
    return with_all_positions(
        cells.toDF(*keep, "label", "position", "score"), len(AGENCY_SCORES)
    )


def _with_score_names(df: DataFrame) -> DataFrame:
    return with_column_names(df, AGENCY_SCORES, "score_name")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC of each agency's score."""
    scores = _unpivot_agency_scores(read_labelled_applications(spark, data_dir))
    return _with_score_names(metrics.roc_auc(scores, ["position"]))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each agency's ROC-AUC with bounds at most 0.002 apart, without ranking scores."""
    return sketches.approx_roc_auc(
        read_labelled_applications(spark, data_dir), AGENCY_SCORES, LABEL
    )


def confusion_and_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agency's confusion matrix, precision, recall and F1 at a 0.5 threshold."""
    scores = _unpivot_agency_scores(read_labelled_applications(spark, data_dir))
    return _with_score_names(metrics.confusion_metrics(scores, ["position"]))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agency's true and false positive rates at every distinct score."""
    scores = _unpivot_agency_scores(read_labelled_applications(spark, data_dir))
    return _with_score_names(
        metrics.roc_pr_curves(scores, ["position"]).drop("precision")
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agency's precision and recall for defaults at every distinct score."""
    points = metrics.roc_pr_curves(
        _unpivot_agency_scores(read_labelled_applications(spark, data_dir)),
        ["position"],
    )
    return _with_score_names(points.selectExpr("* EXCEPT (tpr, fpr)", "tpr AS recall"))


def cutoff_at_false_positive_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each agency's highest-recall threshold at false positive rate caps of 5, 10 and 20%."""
    scores = _unpivot_agency_scores(read_labelled_applications(spark, data_dir))
    return _with_score_names(
        metrics.cutoffs_at_fpr_caps(scores, ["position"], FALSE_POSITIVE_CAPS_PCT)
    )


def score_leaderboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return each agency's train and validation metrics, ranked by validation ROC-AUC."""
    scores = _unpivot_agency_scores(
        with_split(read_labelled_applications(spark, data_dir)), "split"
    )
    leaderboard = _with_score_names(metrics.leaderboard(scores, len(AGENCY_SCORES)))
    return replace_table(leaderboard, Outputs.at(spark, out_dir).leaderboard)


def auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC-AUC of the most complete agency score within each categorical segment."""
    applications = read_labelled_applications(spark, data_dir, spread=True)
    segment_columns = text_columns(applications)
    return labels.auc_by_segment(
        applications, segment_columns, MOST_COMPLETE_SCORE, LABEL
    )


def default_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate for each value of every categorical feature."""
    applications = read_labelled_applications(spark, data_dir)
    rates = labels.rate_by_category(applications, text_columns(applications), LABEL)
    return rates.withColumnsRenamed(RATE_COLUMN_RENAMES)


def default_rate_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate per decile of each numeric feature, grouping nulls separately."""
    applications = read_labelled_applications(spark, data_dir, spread=True)
    rates = labels.rate_by_decile(
        applications, numeric_feature_columns(applications), LABEL
    )
    return rates.withColumnsRenamed(RATE_COLUMN_RENAMES)


def _with_rounded_history(spark: SparkSession, data_dir: str) -> DataFrame:
    applications = HistoryTables.read(spark, data_dir).attach_to(
        read_labelled_applications(spark, data_dir)
    )
    # Floating-point sums depend on summation order; round so that equal totals rank as ties.
    double_columns = [
        name
        for name, dtype in applications[[*HISTORY_COLUMNS]].dtypes
        if dtype == "double"
    ]
    return applications.withColumns({name: F.round(name, 4) for name in double_columns})


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate ROC-AUC of each numeric application and history feature."""
    applications = _with_rounded_history(spark, data_dir)
    return labels.auc_by_feature(
        applications, numeric_feature_columns(applications), LABEL
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of numeric features, including history and the label."""
    applications = _with_rounded_history(spark, data_dir)
    return correlations(applications, [*numeric_feature_columns(applications), LABEL])
