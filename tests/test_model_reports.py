"""Check the model training reports against NumPy references on the same feature matrices."""

from contextlib import nullcontext

import numpy as np
import pytest

from riskloom.models.learners import AdaBoost, Boosting, Forest
from riskloom.plans import training
from riskloom.plans.history import HISTORY_COLUMNS
from riskloom.plans.layout import APPLICANT_KEY, LABEL
from riskloom.plans.matrices import LabelledMatrices
from tests.helpers import (
    matrix_to_arrays,
    fit_reference_logistic,
    logistic_probabilities,
    pairwise_auc,
    rows,
)


@pytest.fixture(scope="module")
def matrices(spark, data_dir):
    """Build the feature matrices once and reuse them for every report in this module."""
    with LabelledMatrices.open(
        spark, data_dir
    ) as shared_matrices, pytest.MonkeyPatch.context() as patch:
        patch.setattr(LabelledMatrices, "open", lambda *_: nullcontext(shared_matrices))
        yield shared_matrices


@pytest.fixture(scope="module")
def train(matrices):
    return matrix_to_arrays(matrices.train, APPLICANT_KEY, LABEL)


@pytest.fixture(scope="module")
def valid(matrices):
    return matrix_to_arrays(matrices.valid, APPLICANT_KEY, LABEL)


@pytest.fixture(scope="module")
def baseline(train):
    return fit_reference_logistic(*train, c=0.01)[0]


BOOSTING_PARAMS = {"rounds": 100, "learning_rate": 0.1, "positive_weight": 11.39}
TREE_REPORTS = {
    training.fit_random_forest: Forest(100, 5, 2, 1, "balanced"),
    training.fit_ada_boost: AdaBoost(rounds=50, learning_rate=0.5),
    training.fit_boost_depthwise: Boosting(
        **BOOSTING_PARAMS, max_depth=3, min_leaf_curvature=1, leaf_penalty=1
    ),
    training.fit_boost_leafwise: Boosting(
        **BOOSTING_PARAMS, max_depth=5, max_leaves=31, min_leaf_rows=20
    ),
    training.fit_boost_regularized: Boosting(
        **BOOSTING_PARAMS | {"learning_rate": 0.05}, max_depth=4, leaf_penalty=3
    ),
}


@pytest.mark.parametrize("report", TREE_REPORTS)
def test_tree_reports_use_expected_hyperparameters(
    spark, data_dir, train, valid, report, monkeypatch
):
    models_by_params = {}
    original_train = training.train

    def train_spy(matrices, params):
        return models_by_params.setdefault(params, original_train(matrices, params))

    monkeypatch.setattr(training, "train", train_spy)
    scores = report(spark, data_dir).toPandas().sort_values(["split", APPLICANT_KEY])
    (model,) = models_by_params[TREE_REPORTS[report]]
    expected = model.probability(np.vstack([train[0], valid[0]]))
    np.testing.assert_allclose(scores.probability, expected, atol=1e-12)
    assert model.trees.depth == getattr(TREE_REPORTS[report], "max_depth", 1)
    assert (
        scores[APPLICANT_KEY].nunique() == len(scores) == len(train[1]) + len(valid[1])
    )
    assert scores.probability.between(0, 1).all()
    assert (scores.prediction == (scores.probability > 0.5)).all()
    valid_scores = scores[scores.split == "valid"]
    assert pairwise_auc(valid_scores.target, valid_scores.probability) > 0.65


def test_logistic_probabilities_match_reference(
    spark, data_dir, train, valid, baseline
):
    scores = training.fit_logistic_regression(spark, data_dir).toPandas()
    expected = logistic_probabilities(baseline, np.vstack([train[0], valid[0]]))
    sorted_scores = scores.sort_values(["split", APPLICANT_KEY])
    np.testing.assert_allclose(sorted_scores.probability, expected, atol=1e-6)


def test_coefficient_path_minimizes_objective_for_each_c(spark, data_dir, train):
    x, y = train
    path = training.logistic_coefficient_path(spark, data_dir).toPandas()
    assert sorted(set(path.c)) == [0.01, 0.1, 1, 10]
    for c, solution in path.sort_values("feature_index").groupby("c"):
        intercept, *coefficients = solution.coefficient
        losses = np.logaddexp(0, np.where(y, -1, 1) * (x @ coefficients + intercept))
        weights = (len(y) / (2 * np.bincount(y)))[y]
        objective = c * weights @ losses + np.square(coefficients).sum() / 2
        assert (
            solution.feature_name.iloc[0] == "intercept"
            and solution.feature_name.is_unique
        )
        np.testing.assert_allclose(solution.objective, objective, rtol=1e-9)
        assert objective == pytest.approx(fit_reference_logistic(x, y, c)[1], rel=1e-7)


def test_ada_boost_rounds_match_recomputed_errors_and_alphas(spark, data_dir, train):
    x, y = train
    stumps = training.ada_boost_rounds(spark, data_dir).orderBy("round_no").collect()
    assert [stump.round_no for stump in stumps] == list(range(1, 51))
    weights = np.ones(len(y))
    for stump in stumps:
        is_left = x[:, stump.feature_index] <= stump.threshold
        majority_classes = [
            np.bincount(y[mask], weights[mask], 2).argmax()
            for mask in (is_left, ~is_left)
        ]
        misclassified = np.where(is_left, stump.left_class, stump.right_class) != y
        error = weights[misclassified].sum() / weights.sum()
        assert np.abs(x[:, stump.feature_index] - stump.threshold).min() > 1e-9
        assert majority_classes == [stump.left_class, stump.right_class]
        assert stump.weighted_error == pytest.approx(error, abs=1e-8)
        assert stump.alpha == pytest.approx(0.5 * np.log((1 - error) / error), abs=1e-8)
        weights[misclassified] *= np.exp(stump.alpha)


def test_feature_lift_matches_reference_for_each_feature_set(
    spark, data_dir, matrices, train, valid
):
    lift = {row[0]: row for row in rows(training.history_feature_lift(spark, data_dir))}
    catalog = matrices.preprocessor.catalog(spark).collect()
    excluded_by_feature_set = {
        "application": HISTORY_COLUMNS,
        "with_bureau": HISTORY_COLUMNS[7:],
        "with_previous": HISTORY_COLUMNS[:7],
        "all": (),
    }
    for name, excluded_columns in excluded_by_feature_set.items():
        columns = [
            row.feature_index
            for row in catalog
            if row.column_name not in excluded_columns
        ]
        coefficients, _ = fit_reference_logistic(train[0][:, columns], train[1], c=0.01)
        aucs = [
            pairwise_auc(y, x[:, columns] @ coefficients[:-1])
            for x, y in (train, valid)
        ]
        assert lift[name][1:] == pytest.approx((len(columns), *aucs), abs=1e-4)


def test_class_weight_comparison_matches_reference_metrics(
    spark, data_dir, train, valid
):
    x, y = valid
    actual = {
        row[0]: row for row in rows(training.class_weight_comparison(spark, data_dir))
    }
    for name, weights in {
        "none": (1, 1),
        "balanced": None,
        "fixed": (1, 11.39),
    }.items():
        p = logistic_probabilities(fit_reference_logistic(*train, 0.01, weights)[0], x)
        tn, fp, fn, tp = np.bincount(2 * y + (p > 0.5), minlength=4)
        expected = (
            len(y),
            tp,
            fp,
            fn,
            tn,
            2 * tp / (2 * tp + fp + fn),
            pairwise_auc(y, p),
        )
        assert actual[name][1:] == pytest.approx(expected, abs=1e-4)


def test_roc_and_precision_recall_curves_match_reference(
    spark, data_dir, train, valid, baseline
):
    curves = training.trained_model_curves(spark, data_dir).toPandas()
    for split, (x, y) in {"train": train, "valid": valid}.items():
        points = curves[curves.split == split].sort_values("threshold", ascending=False)
        margins = x @ baseline[:-1]
        predicted_positives = (points.tp + points.fp).to_numpy()
        auc = np.trapezoid([0, *points.tpr], [0, *points.fpr])
        assert auc == pytest.approx(
            pairwise_auc(y, margins), abs=1e-4
        ) and predicted_positives[-1] == len(y)
        true_positives = np.cumsum(y[np.argsort(-margins)])[predicted_positives - 1]
        np.testing.assert_allclose(
            points.precision, true_positives / predicted_positives
        )
