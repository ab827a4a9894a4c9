"""DuckDB SQL for score and feature evaluation."""

from riskloom.plans.history import HISTORY_COLUMNS
from riskloom.plans.ingest_sql import ENRICHED_APPLICATIONS, LABELLED_WITH_SPLIT
from riskloom.plans.profiling_sql import (
    IS_NUMERIC_FEATURE,
    TRAIN_NUMERIC_CELLS,
    TRAIN_STRING_CELLS,
    cells,
    decile_sql,
)

_SCORES = f"""(
    SELECT split, target, unnest(['ext_risk_1', 'ext_risk_2', 'ext_risk_3']) AS score_name,
        unnest([ext_risk_1, ext_risk_2, ext_risk_3]) AS score
    FROM ({LABELLED_WITH_SPLIT}))"""


def _roc_auc_sql(scores_sql: str, group_by: str) -> str:
    """Build a query for ROC-AUC per group from the positives' mid-rank sum (Mann-Whitney U)."""
    return f"""
        SELECT {group_by}, count(score) FILTER (target = 1) AS positives,
            count(score) FILTER (target = 0) AS negatives,
            (sum(mid_rank) FILTER (target = 1 AND score IS NOT NULL)
                - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score NULLS LAST)
                + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mid_rank
            FROM {scores_sql})
        GROUP BY {group_by}"""


def _confusion_sql(group_by: str) -> str:
    return f"""
        SELECT {group_by}, count(*) FILTER (score > 0.5 AND target = 1) AS tp,
            count(*) FILTER (score > 0.5 AND target = 0) AS fp,
            count(*) FILTER (score <= 0.5 AND target = 1) AS fn,
            count(*) FILTER (score <= 0.5 AND target = 0) AS tn,
            tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
            2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
        FROM {_SCORES} GROUP BY {group_by}"""


ROC_AUC = _roc_auc_sql(_SCORES, "score_name")

CONFUSION_AND_F1 = _confusion_sql("score_name")

_CURVE_POINTS = f"""(
    SELECT DISTINCT score_name, score AS threshold,
        count(*) FILTER (target = 1) OVER flagged AS tp,
        count(*) FILTER (target = 0) OVER flagged AS fp, positives, negatives
    FROM {_SCORES} JOIN ({ROC_AUC}) USING (score_name) WHERE score IS NOT NULL
    WINDOW flagged AS (PARTITION BY score_name ORDER BY score DESC))"""

ROC_CURVE = f"""
    SELECT score_name, threshold, tp, fp, tp / nullif(positives, 0) AS tpr,
        fp / nullif(negatives, 0) AS fpr
    FROM {_CURVE_POINTS}
"""

PRECISION_RECALL_CURVE = f"""
    SELECT score_name, threshold, tp, fp, tp / (tp + fp) AS precision,
        tp / nullif(positives, 0) AS recall
    FROM {_CURVE_POINTS}
"""

CUTOFF_AT_FALSE_POSITIVE_CAP = f"""
    WITH best AS (
        SELECT score_name, cap_pct, threshold, tp AS caught, fp AS alarms
        FROM (SELECT *, unnest([5, 10, 20]) AS cap_pct FROM {_CURVE_POINTS})
        WHERE 100 * fp <= cap_pct * negatives
        QUALIFY row_number() OVER (
            PARTITION BY score_name, cap_pct ORDER BY tp DESC, threshold DESC) = 1)
    SELECT score_name, cap_pct, threshold, coalesce(caught, 0) AS tp, coalesce(alarms, 0) AS fp,
        positives - tp AS fn, negatives - fp AS tn
    FROM (SELECT *, unnest([5, 10, 20]) AS cap_pct FROM ({ROC_AUC}))
    LEFT JOIN best USING (score_name, cap_pct)
"""

SCORE_LEADERBOARD = f"""
    SELECT *, (row_number() OVER (ORDER BY y_test_roc DESC NULLS LAST, score_name))::INT AS place,
        place = 1 AS is_best
    FROM (
        SELECT score_name, coalesce(max(f1) FILTER (split = 'train'), 0) AS y_train_f1_score,
            max(f1) FILTER (split = 'valid') AS y_test_f1_score,
            max(roc_auc) FILTER (split = 'train') AS y_train_roc,
            max(roc_auc) FILTER (split = 'valid') AS y_test_roc
        FROM ({_roc_auc_sql(_SCORES, "score_name, split")})
        JOIN ({_confusion_sql("score_name, split")}) USING (score_name, split)
        GROUP BY score_name)
"""

AUC_BY_SEGMENT = _roc_auc_sql(
    f"""(SELECT column_name, text AS category, target, ext_risk_2 AS score
        FROM {TRAIN_STRING_CELLS} WHERE ext_risk_2 IS NOT NULL)""",
    "column_name, category",
)

_DEFAULT_RATE_AGGREGATES = """
    count(*) AS row_count, count(*) FILTER (target = 1) AS default_count,
    avg(target) AS default_rate
"""

DEFAULT_RATE_BY_CATEGORY = f"""
    SELECT column_name, text AS category, {_DEFAULT_RATE_AGGREGATES} FROM {TRAIN_STRING_CELLS} GROUP BY column_name, text
"""

DEFAULT_RATE_BY_DECILE = f"""
    SELECT column_name, decile, min(number) AS min_value, max(number) AS max_value, {_DEFAULT_RATE_AGGREGATES}
    FROM (SELECT *, {decile_sql("column_name")} AS decile FROM {TRAIN_NUMERIC_CELLS})
    GROUP BY column_name, decile
"""

_FEATURES_AS_SCORES = f"""(
    SELECT column_name, target,
        if(column_name IN {HISTORY_COLUMNS}, round(number, 4), number) AS score
    FROM {cells(f"({ENRICHED_APPLICATIONS} WHERE split <> 'test')", "target")}
    WHERE {IS_NUMERIC_FEATURE})"""

SINGLE_FEATURE_AUC = f"""
    SELECT column_name, positives + negatives AS value_count, roc_auc
    FROM ({_roc_auc_sql(_FEATURES_AS_SCORES, "column_name")})
"""
