from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskloom.operators import metrics, sketches
from riskloom.plans import evaluation, evaluation_sql, profiling
from riskloom.sources.tables import local_table
from tests.helpers import rows, run_sql


def make_scored_df(spark, labels, scores):
    return local_table(spark, zip(labels, scores), "label int, score double")


def test_roc_auc_gives_half_credit_for_ties(spark):
    df = make_scored_df(spark, [0, 0, 1, 1, 1], [0.1, 0.5, 0.5, 0.9, None])
    assert rows(metrics.roc_auc(df, [])) == [(2, 2, 0.875)]


def test_single_class_has_null_auc_and_zero_f1(spark):
    result = metrics.evaluate(make_scored_df(spark, [0, 0], [0.1, 0.2]), []).first()
    assert (result.roc_auc, result.f1, result.tn) == (None, 0.0, 2)


def test_f1_uses_positive_class_and_exclusive_threshold(spark):
    df = make_scored_df(spark, [0, 0, 1, 1], [0.0, 0.5, 0.5, 0.6])
    assert rows(metrics.confusion_metrics(df, [])) == [
        (1, 0, 1, 2, 1.0, 0.5, pytest.approx(2 / 3))
    ]


def test_no_positive_predictions_when_no_cutoff_meets_fpr_cap(spark):
    df = make_scored_df(spark, [0, 1, 0, 0, 0], [0.9, 0.8, 0.7, 0.1, 0.1])
    cutoffs_df = metrics.cutoffs_at_fpr_caps(df, [], [10, 50])
    assert rows(cutoffs_df, "cap_pct") == [
        (10, None, 0, 0, 1, 4),
        (50, 0.8, 1, 1, 0, 3),
    ]


def test_leaderboard_breaks_ties_by_position_and_ranks_unscored_models_last(spark):
    records = [
        (position, "valid", label, float(label))
        for position in (2, 1)
        for label in (0, 1)
    ]
    df = local_table(
        spark, records, "position int, split string, label int, score double"
    )
    leaderboard_df = metrics.leaderboard(df, 3).select("position", "place", "is_best")
    assert rows(leaderboard_df, "place") == [(1, 1, True), (2, 2, False), (0, 3, False)]


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_approx_quantiles_are_observed_values_within_rank_error(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    applications_pdf = pd.read_parquet(f"{input_dir}/application_train.parquet")
    estimates = profiling.approx_column_quantiles(spark, input_dir).collect()
    assert len(estimates) == 5 * (applications_pdf.select_dtypes("number").shape[1] - 2)
    for name, q, count, estimate in estimates:
        values = applications_pdf[name].dropna().to_numpy()
        assert count == len(values) and (
            estimate in values if count else estimate is None
        )
        if count:
            assert (values < estimate).sum() <= (q + 0.001) * count + 1
            assert (values <= estimate).sum() >= (q - 0.001) * count - 1


@pytest.fixture
def many_task_groups(monkeypatch):
    monkeypatch.setattr(sketches, "TASK_GROUP", "spark_partition_id() DIV 2")


def test_merged_sketches_of_sorted_partitions_stay_within_rank_error(
    spark, many_task_groups
):
    count = 2_000_000
    probabilities = [0.025, 0.5, 0.975]
    actual = sketches.approx_quantiles(
        spark.range(0, count, 1, 24), ["id"], probabilities
    ).collect()
    assert [row.estimate / count for row in actual] == pytest.approx(
        probabilities, abs=0.001
    )


def test_frequent_values_handles_long_tail_and_many_nulls(spark, many_task_groups):
    rng = np.random.default_rng(1)
    values = [
        *range(1_000, 98_000),
        *[1] * 1_100,
        *[2] * 1_001,
        *[3] * 899,
        *[None] * 200_000,
    ]
    df = spark.createDataFrame(
        pa.table({"x": rng.permutation(values).tolist()})
    ).repartition(6)
    actual = rows(sketches.frequent_values(df, "x"), "value")
    assert [row[:2] for row in actual] == [("1", 100_000), ("2", 100_000)]
    assert [row[2] for row in actual] == pytest.approx([1_100, 1_001], abs=100)


def test_frequent_values_of_history_tables_are_within_error_bounds(spark, data_dir):
    estimates = {
        row[:3]: row[4]
        for row in rows(profiling.approx_frequent_values(spark, data_dir))
    }
    for table, columns in profiling.SKEW_PRONE_COLUMNS.items():
        for name in columns:
            counts = Counter(
                pd.read_parquet(f"{data_dir}/{table}.parquet")[name].dropna()
            )
            total = counts.total()
            for value, count in counts.items():
                estimate = estimates.pop((table, name, str(value)), None)
                if estimate is None:
                    assert count < 0.01 * total
                else:
                    assert (
                        count >= 0.009 * total
                        and abs(estimate - count) <= 0.001 * total
                    )
    assert not estimates


def test_auc_bounds_hold_across_score_distributions(spark):
    rng = np.random.default_rng(2)
    labels = (rng.random(40_000) < 0.4).astype(int)
    base_scores = rng.normal(labels, 1)
    scores = {
        "smooth": base_scores,
        "crowded": 0.5 + base_scores * 1e-13,
        "mostly_tied": np.where(
            rng.random(len(labels)) < 0.9, base_scores.round() * 0.0, base_scores
        ),
        "constant": np.ones(len(labels)),
        "negatives_in_one_gap": np.where(
            labels, base_scores, 1.00001 + base_scores * 1e-9
        ),
    }
    df = spark.createDataFrame(pa.table({"y": labels, **scores})).repartition(5)
    actual = sketches.approx_roc_auc(df, list(scores), "y").collect()
    assert len(actual) == len(scores)
    for name, positives, negatives, estimate, low, high in actual:
        rank_sum = pd.Series(scores[name]).rank()[labels == 1].sum()
        exact_auc = (rank_sum - positives * (positives + 1) / 2) / (
            positives * negatives
        )
        assert (positives, negatives) == (labels.sum(), len(labels) - labels.sum())
        assert (
            low - 1e-12 <= exact_auc <= high + 1e-12
            and low <= estimate <= high <= low + 0.002
        )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_auc_bounds_of_external_scores_contain_exact_auc(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    exact_rows = (
        run_sql(input_dir, evaluation_sql.ROC_AUC).sort_by("score_name").to_pylist()
    )
    approx_rows = sorted(evaluation.approx_roc_auc(spark, input_dir).collect())
    for row, expected in zip(approx_rows, exact_rows, strict=True):
        *name_and_counts, exact_auc = expected.values()
        assert list(row[:3]) == name_and_counts
        if exact_auc is None:
            assert row[3:] == (None, None, None)
        else:
            assert (
                row.auc_low - 1e-9
                <= exact_auc
                <= row.auc_high + 1e-9
                <= row.auc_low + 0.002
            )
