"""Tests for single-shard tree growing, checked against an exhaustive split search on raw rows."""

import heapq
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.functions.batches import SparseRows, expit
from riskloom.models import growing
from riskloom.models.binning import Bins
from riskloom.models.learners import BOOTSTRAP_CDF, AdaBoost, Boosting, Forest
from riskloom.models.shard import Shard
from riskloom.models.trees import Trees
from riskloom.plans import families


def sample(num_rows=500, seed=0):
    """Generate labelled rows with three discrete features, two flags and a 40-level one-hot category."""
    rng = np.random.default_rng(seed)
    numeric = rng.integers(-8, 12, (num_rows, 3)) / 4
    flags = rng.random((num_rows, 2)) < 0.3
    one_hot = np.eye(40)[rng.integers(40, size=num_rows)]
    x = np.column_stack([numeric, flags, one_hot])
    y = rng.random(num_rows) < expit(x[:, 0] - x[:, 1] * x[:, 3] + 2 * x[:, 7] - 1)
    return x, y.astype(np.int8)


def make_bins(x):
    exclusive_groups = [[feature] for feature in range(min(5, x.shape[1]))] + [
        list(range(5, x.shape[1]))
    ]
    return Bins([np.unique([0, *values])[:-1] for values in x.T], exclusive_groups)


def to_sparse_rows(x):
    rows, columns = np.nonzero(x)
    return SparseRows(
        np.searchsorted(rows, np.arange(len(x) + 1)), columns, x[rows, columns]
    )


def make_shard(x, y, bins):
    draws = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, len(x))
    return Shard(y, draws, bins.codes(to_sparse_rows(x)), bins)


def fit(options, x, y):
    bins, trees = make_bins(x), []
    shard = make_shard(x, y, bins)
    learners = options.learners(None, tuple(np.bincount(y, minlength=2).tolist()))
    for learner in learners:
        while not learner.done:
            learner.advance(
                learner.measure(shard, learner.margins(shard, np.zeros(len(x)))), bins
            )
        trees.append(learner.finished)
    return options.model(bins.decode(Trees.join(trees)), learners)


def reference_boosting_margins(options: Boosting, x, y):
    """Compute reference margins using standard gradient boosting with best-first tree growth."""
    weight = np.where(y, options.positive_weight, 1.0)
    margin = np.full(len(y), np.log(weight[y == 1].sum() / weight[y == 0].sum()))
    for _ in range(options.rounds):
        p = expit(margin)
        gradient = weight * (y - p)
        hessian = weight * p * (1 - p)
        for rows in grow_reference_leaves(options, x, gradient, hessian):
            step = gradient[rows].sum() / (hessian[rows].sum() + options.leaf_penalty)
            margin[rows] += options.learning_rate * step
    return margin


def grow_reference_leaves(options: Boosting, x, gradient, hessian):
    def score_leaf(rows):
        return gradient[rows].sum() ** 2 / (hessian[rows].sum() + options.leaf_penalty)

    def is_valid_leaf(rows):
        meets_min_hessian = hessian[rows].sum() >= options.min_leaf_curvature
        return meets_min_hessian and len(rows) >= options.min_leaf_rows

    def make_heap_entry(rows, depth):
        best_gain = max(options.min_gain, 1e-9)
        best_split = None
        for values in x[rows].T if depth != options.max_depth else []:
            for threshold in np.unique(values)[:-1]:
                split = rows[values <= threshold], rows[values > threshold]
                if (
                    all(map(is_valid_leaf, split))
                    and sum(map(score_leaf, split)) - score_leaf(rows)
                    > best_gain + 1e-7
                ):
                    best_gain = sum(map(score_leaf, split)) - score_leaf(rows)
                    best_split = split
        return -best_gain if best_split else 0, rows[0], rows, depth, best_split

    leaves = [make_heap_entry(np.arange(len(x)), 0)]
    while leaves[0][-1] and len(leaves) != options.max_leaves:
        *_, depth, best_split = heapq.heappop(leaves)
        for child_rows in best_split:
            heapq.heappush(leaves, make_heap_entry(child_rows, depth + 1))
    return [rows for _, _, rows, _, _ in leaves]


@settings(deadline=None, max_examples=40, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 255), min_size=1, max_size=5), min_size=1, max_size=8
    ),
    st.sampled_from([3, 32, 255, 256]),
)
def test_exclusive_feature_bundling_preserves_bin_indices(threshold_counts, max_bins):
    rng = np.random.default_rng(0)
    thresholds, exclusive_groups = [], []
    for counts in threshold_counts:
        exclusive_groups.append(
            list(range(len(thresholds), len(thresholds) + len(counts)))
        )
        thresholds += [np.sort(rng.normal(size=count % max_bins)) for count in counts]
    x = np.zeros((50, len(thresholds)))
    for features in exclusive_groups:
        x[np.arange(50), rng.choice(features, 50)] = rng.normal(size=50).round(1)
    bins = Bins(thresholds, exclusive_groups, max_bins)
    codes = bins.codes(to_sparse_rows(x))
    for feature, feature_thresholds in enumerate(thresholds):
        bin_indices = bins.bin_of[feature, codes[:, bins.column[feature]]]
        assert (
            bin_indices.tolist()
            == np.searchsorted(feature_thresholds, x[:, feature]).tolist()
        )


@pytest.mark.parametrize(
    "limits",
    [
        {
            "max_depth": 3,
            "min_leaf_curvature": 3.0,
            "leaf_penalty": 1.0,
            "positive_weight": 11.39,
        },
        {"max_depth": 4, "min_gain": 2.0, "leaf_penalty": 3.0, "min_leaf_rows": 5},
        {"max_depth": None, "max_leaves": 9, "min_leaf_rows": 10},
        {"max_depth": 3, "max_leaves": 6, "min_leaf_rows": 20},
    ],
    ids=["depth and curvature", "gain and penalty", "leaf budget", "budget and depth"],
)
def test_boosting_matches_reference(limits):
    x, y = sample()
    options = Boosting(rounds=5, learning_rate=0.3, **limits)
    expected = reference_boosting_margins(options, x, y)
    np.testing.assert_allclose(fit(options, x, y).margin(x), expected, atol=1e-6)


@pytest.mark.parametrize(
    "family", families.FAMILIES[3:], ids=lambda family: family.name
)
def test_each_boosting_family_matches_reference(family):
    x, y = sample()
    options = replace(family.first_choice(), rounds=12)
    expected = reference_boosting_margins(options, x, y)
    np.testing.assert_allclose(fit(options, x, y).margin(x), expected, atol=1e-6)


def test_boosted_trees_respect_leaf_limits_and_take_exact_newton_steps():
    x, y = sample()
    options = Boosting(
        rounds=25, max_depth=None, max_leaves=8, min_leaf_rows=10, leaf_penalty=2.0
    )
    model = fit(options, x, y)
    assert len(model.trees.roots) == 25
    margin = np.full(len(y), model.offset)
    for leaf_by_row in model.trees.leaves(x, np.arange(len(x))).T:
        p = expit(margin)
        leaves, sizes = np.unique(leaf_by_row, return_counts=True)
        assert len(leaves) <= 8 and sizes.min() >= 10
        steps = (
            np.bincount(leaf_by_row, y - p)
            / (np.bincount(leaf_by_row, p * (1 - p)) + 2)
        )[leaves]
        np.testing.assert_allclose(model.trees.value[leaves], 0.1 * steps, atol=1e-7)
        margin += model.trees.value[leaf_by_row]


def test_each_tree_subsamples_rows_and_features_independently():
    x, y = sample(4_000)
    shard = make_shard(x, y, make_bins(x))
    first_mask = shard.uniform(1) < 0.7
    second_mask = shard.uniform(2) < 0.7
    assert (first_mask.mean(), (first_mask & second_mask).mean()) == pytest.approx(
        (0.7, 0.49), abs=0.03
    )

    trees = fit(
        Boosting(rounds=12, feature_share=0.2, row_share=0.7), x[:, :5], y
    ).trees
    features_by_tree = np.split(
        np.where(np.isfinite(trees.threshold), trees.feature, -1), trees.roots[1:]
    )
    used_features = [set(node_features) - {-1} for node_features in features_by_tree]
    assert (
        all(len(features) == 1 for features in used_features)
        and len(set.union(*used_features)) > 2
    )


@pytest.mark.parametrize("class_weight", ["none", "balanced", "balanced_subsample"])
def test_forest_leaf_values_match_weighted_positive_rate_of_bootstrap_sample(
    class_weight,
):
    x, y = sample()
    options = Forest(
        3, max_depth=6, min_split_rows=9, min_leaf_rows=2, class_weight=class_weight
    )
    trees = fit(options, x, y).trees
    shard = make_shard(x, y, make_bins(x))
    seeds = [tree.seed for tree in options.learners(None, (1, 1))[0].growing]
    assert 1 < trees.depth <= 6
    for leaf_by_row, seed in zip(
        trees.leaves(x, np.arange(len(x))).T, seeds, strict=True
    ):
        bootstrap_counts = np.searchsorted(BOOTSTRAP_CDF, shard.uniform(seed))
        class_counts = {
            "none": np.ones(2),
            "balanced": np.bincount(y),
            "balanced_subsample": np.bincount(y, bootstrap_counts),
        }
        weight = bootstrap_counts / class_counts[class_weight][y]
        leaves, sizes = np.unique(leaf_by_row[bootstrap_counts > 0], return_counts=True)
        positive_rates = (
            np.bincount(leaf_by_row, weight * y)[leaves]
            / np.bincount(leaf_by_row, weight)[leaves]
        )
        assert sizes.min() >= 2
        np.testing.assert_allclose(3 * trees.value[leaves], positive_rates, atol=1e-9)


def test_adaboost_stops_on_perfect_stump_and_discards_chance_level_stump():
    x = np.array([[1.0], [1.0], [2.0], [2.0]])
    (stump,) = fit(AdaBoost(), x, np.array([0, 0, 1, 1], np.int8)).stumps
    assert (stump.threshold, stump.left_class, stump.right_class) == (1.0, 0, 1)
    assert (stump.weighted_error, stump.alpha) == (0.0, 1.0)

    chance_model = fit(AdaBoost(), x, np.array([0, 1, 0, 1], np.int8))
    assert not chance_model.stumps and chance_model.probability(x).tolist() == [0.5] * 4


@pytest.mark.parametrize(
    "limits", [{"max_depth": 5}, {"max_depth": None, "max_leaves": 12}]
)
def test_histogram_subtraction_scans_fewer_rows_without_changing_model(
    monkeypatch, limits
):
    (x, y), row_counts, histograms = sample(2_000), [], Shard.histograms

    def spy_histograms(shard, rows, *args):
        row_counts.append(len(rows))
        return histograms(shard, rows, *args)

    monkeypatch.setattr(Shard, "histograms", spy_histograms)
    options = Boosting(rounds=4, min_leaf_rows=3, feature_share=0.8, **limits)
    subtraction_model = fit(options, x, y)
    rows_with_subtraction = sum(row_counts)
    assert row_counts[0] == len(x) and max(row_counts[1:4]) <= len(x) / 2

    monkeypatch.setattr(growing, "MAX_KEPT_BYTES", 0)
    np.testing.assert_array_equal(
        fit(options, x, y).margin(x), subtraction_model.margin(x)
    )
    assert sum(row_counts) - rows_with_subtraction > 1.5 * rows_with_subtraction


def test_skips_traversal_and_histograms_for_unscanned_rows_and_leaves(monkeypatch):
    (x, y), histogram_calls, traversed_rows, cumsum_nodes = sample(2_000), [], [], []
    histograms = Shard.histograms
    add_up = Trees.add_up
    left_sums = Bins.left_sums

    def spy_histograms(shard, rows, node, pairs, node_count, *args):
        histogram_calls.append((len(rows), node_count))
        return histograms(shard, rows, node, pairs, node_count, *args)

    def spy_add_up(trees, get_leaves, row_count):
        traversed_rows.append(row_count)
        return add_up(trees, get_leaves, row_count)

    def spy_left_sums(bins, sums, splits):
        cumsum_nodes.append(sums.shape[2])
        return left_sums(bins, sums, splits)

    monkeypatch.setattr(Shard, "histograms", spy_histograms)
    monkeypatch.setattr(Trees, "add_up", spy_add_up)
    monkeypatch.setattr(Bins, "left_sums", spy_left_sums)
    fit(Boosting(rounds=2, max_depth=3), x, y)
    assert traversed_rows == [
        row_count for row_count, _ in histogram_calls[3:]
    ] and sum(traversed_rows) < 2.5 * len(x)
    assert (
        cumsum_nodes
        == [node_count for _, node_count in histogram_calls]
        == [1, 1, 2] * 2
    )
