"""Tests for distributed training on Spark: partitioning, shuffle aggregation and recomputation."""

import pickle
import threading
import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql.functions import expr

from riskloom.functions.batches import SparseRows, expit, matrix_to_list_array
from riskloom.models import ensembles, linear, passes, search, training_set
from riskloom.models.fitting import fit_models, fit_on, predict, score_models
from riskloom.models.learners import AdaBoost, Boosting, Forest
from riskloom.models.linear import LinearModel, Logistic, fit_logistic
from riskloom.models.mllib import Mllib
from riskloom.models.search import ModelFamily, random_search
from riskloom.models.training_set import TrainingSet
from riskloom.plans.families import FAMILIES
from tests.helpers import (
    reference_f1,
    fit_reference_logistic,
    make_matrix,
    pairwise_auc,
)

TREE_SETTINGS = [
    Boosting(rounds=5, max_depth=None, max_leaves=5, min_leaf_rows=5, row_share=0.8),
    Boosting(rounds=3, max_depth=2, feature_share=0.7),
    AdaBoost(rounds=6),
    Forest(trees=12, max_depth=3, class_weight="balanced_subsample"),
]


@pytest.fixture(scope="module")
def sample():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(600, 6)) * [1, 1, 1, 1e5, 1e-3, 0]
    y = rng.random(600) < 1 / (1 + np.exp(1.5 - 2 * x[:, 0] + x[:, 1]))
    return x, y.astype(int)


@pytest.fixture(scope="module")
def data(spark, sample):
    with TrainingSet(
        make_matrix(spark, *sample), "id", "y", expr("int(id % 2)")
    ) as dataset:
        yield dataset


def test_logistic_regression_converges_to_optimum(data, sample):
    x, y = sample
    fits = [
        (Logistic(0.01, "balanced"), None),
        (Logistic(10.0, 3.0, columns=[0, 3]), 1),
    ]
    optima = [
        fit_reference_logistic(x, y, 0.01),
        fit_reference_logistic(x[::2, [0, 3]], y[::2], 10, (1, 3)),
    ]
    for model, (params, objective) in zip(fit_logistic(data, fits), optima):
        assert model.objective == pytest.approx(objective, rel=1e-6)
        assert (model.coefficients[0], model.intercept) == pytest.approx(
            params[[0, -1]], rel=1e-3
        )


@pytest.mark.parametrize("levels", [5_000, 60_000])
def test_logistic_regression_converges_with_high_cardinality_feature(spark, levels):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(20_000, 3)) * [1, 300, 0.01]
    level = (levels * rng.random(len(x)) ** 3).astype(np.int32)
    y = (
        rng.logistic(size=len(x)) < x[:, 0] + rng.normal(size=levels)[level] - 2
    ).astype(int)
    input_df = spark.createDataFrame(
        pa.table(
            {
                "id": np.arange(len(x)),
                "y": y,
                "level": level,
                "x": matrix_to_list_array(x),
            }
        )
    )
    entries = "array(0, 1, 2, level + 3) AS indices, x || array(1D) AS values"
    features = f"struct({levels + 3} AS size, {entries})"
    matrix = input_df.selectExpr("id", "y", f"{features} features")
    c_values = (0.01, 0.1, 1, 10)
    models = fit_on(matrix, "id", "y", *[Logistic(c, "balanced") for c in c_values])

    for c, model in zip(c_values, models):
        weight = c * (len(y) / (2 * np.bincount(y)))[y]
        coefs = model.coefficients
        margin = x @ coefs[:3] + coefs[level + 3] + model.intercept
        primal_objective = (
            weight @ (np.logaddexp(0, margin) - y * margin) + coefs @ coefs / 2
        )
        # When the residuals sum to zero, the dual objective is a lower bound on the primal minimum.
        p = expit(margin)
        residual = weight * (y - p)
        implied_coefs = np.concatenate([residual @ x, np.bincount(level, residual)])
        dual_objective = (
            -weight @ (p * np.log(p) + (1 - p) * np.log1p(-p))
            - implied_coefs @ implied_coefs / 2
        )
        assert model.converged and abs(residual.sum()) < 1e-6 * primal_objective
        assert model.objective == pytest.approx(primal_objective)
        assert primal_objective == pytest.approx(dual_objective, rel=1e-4)
    np.testing.assert_allclose(
        predict(matrix, model).toArrow().sort_by("id")["probability"], p
    )


def test_higher_max_bins_finds_exact_threshold(spark):
    x = np.arange(1.0, 251)[:, None]
    stumps = [AdaBoost(rounds=1, max_bins=max_bins) for max_bins in (32, 255)]
    coarse, fine = fit_on(make_matrix(spark, x, x[:, 0] > 103), "id", "y", *stumps)
    assert coarse.stumps[0].weighted_error > 0 and fine.stumps[0].threshold == 103.5


def test_ensembles_are_independent_of_partitioning(spark, data, sample, monkeypatch):
    fits = [(settings, fold) for settings in TREE_SETTINGS for fold in (0, 1)]
    collected_models = fit_models(data, fits)

    monkeypatch.setattr(passes, "MAX_COLLECTED_BYTES", 1_000)
    monkeypatch.setattr(ensembles, "MAX_WALK_STEPS", 200)
    monkeypatch.setattr(ensembles, "MAX_PASS_NODES", 60)
    matrix = make_matrix(spark, *sample).repartition(5)
    with TrainingSet(
        matrix, "id", "y", expr("int(id % 2)"), max_task_rows=70
    ) as repartitioned:
        shuffled_models = fit_models(repartitioned, fits)
    for expected, actual in zip(collected_models, shuffled_models):
        np.testing.assert_array_equal(expected.trees.threshold, actual.trees.threshold)
        np.testing.assert_allclose(
            expected.margin(sample[0]), actual.margin(sample[0]), atol=1e-8
        )


def test_long_running_boosters_share_passes(data, monkeypatch):
    learners_per_pass = []

    def spy_run_pass(rdd, learners, *args):
        learners_per_pass.append(len(learners))
        return passes.run_pass(rdd, learners, *args)

    monkeypatch.setattr(ensembles, "run_pass", spy_run_pass)
    monkeypatch.setattr(ensembles, "MAX_GROUPS", 2)
    round_counts = [8, 8, *[2] * 8]
    models = fit_models(
        data, [(Boosting(rounds, max_depth=1), None) for rounds in round_counts]
    )
    assert [len(model.trees.roots) for model in models] == round_counts
    assert (
        sum(learners_per_pass) == sum(round_counts) and len(learners_per_pass) <= 8 + 2
    )


def test_cache_eviction_between_passes_does_not_change_model(
    spark, sample, monkeypatch
):
    matrix = make_matrix(spark, *sample)
    settings = Boosting(rounds=3, max_depth=2, row_share=0.7)
    (baseline,) = fit_on(matrix, "id", "y", settings)

    def run_pass_uncached(rdd, *args):
        rdd.unpersist(blocking=True)
        return passes.run_pass(rdd, *args)

    monkeypatch.setattr(ensembles, "run_pass", run_pass_uncached)
    monkeypatch.setattr(ensembles, "MAX_WALK_STEPS", -np.inf)
    (recovered,) = fit_on(matrix, "id", "y", settings)
    np.testing.assert_allclose(recovered.margin(sample[0]), baseline.margin(sample[0]))


@pytest.mark.parametrize("collected_bytes", [1_000, 30], ids=["collected", "shuffled"])
def test_tree_aggregation_when_task_count_exceeds_fan_in(
    data, monkeypatch, collected_bytes
):
    monkeypatch.setattr(passes, "FAN_IN", 4)
    monkeypatch.setattr(passes, "MAX_COLLECTED_TASKS", 4)
    monkeypatch.setattr(passes, "MAX_COLLECTED_BYTES", collected_bytes)

    def compute_partial_sums(states, value):
        return [(model, np.array([0.0, 1, model * value])) for model in states]

    blocks = data.spark.sparkContext.range(700, numSlices=14)
    totals = passes.run_pass(
        blocks, {1: [], 5: []}, compute_partial_sums, list.extend, 6
    )
    assert totals == {model: [0, 700, model * sum(range(700))] for model in (1, 5)}


@pytest.mark.parametrize("label", [0, 1])
def test_predicts_probabilities_with_single_class_and_constant_features(spark, label):
    x = np.zeros((5, 3))
    models = fit_on(
        make_matrix(spark, x, np.full(5, label)), "id", "y", Logistic(), *TREE_SETTINGS
    )
    for model in models:
        assert np.abs(model.probability(x) - label).max() < 0.2


def test_rejects_non_binary_labels(spark):
    with pytest.raises(ValueError, match="0 or 1"):
        TrainingSet(make_matrix(spark, np.zeros((2, 1)), [0, 2]), "id", "y")


def test_sampled_params_are_distinct_reproducible_grid_points():
    for family in FAMILIES:
        candidates = family.draw(10, seed=42)
        assert candidates == family.draw(10, seed=42) != family.draw(10, seed=1)
        assert len({family.settings(**params) for params in candidates}) == 10
        assert all(
            value in family.grid[name]
            for params in candidates
            for name, value in params.items()
        )


def test_random_search_scores_held_out_folds_and_refits_best_model(
    data, sample, monkeypatch
):
    x, y = sample
    monkeypatch.setattr(search, "MAX_WAVE_NODES", 30)
    families = [
        ModelFamily("linear", Logistic, {"columns": ([4], [0, 1])}),
        ModelFamily("stumps", AdaBoost, {"rounds": (1, 5)}),
        ModelFamily(
            "mllib", partial(Mllib, DecisionTreeClassifier()), {"maxDepth": (0, 3)}
        ),
    ]
    linear, stumps, mllib = random_search(data, families)
    best_params = [result.best.params for result in (linear, stumps, mllib)]
    assert best_params == [{"columns": [0, 1]}, {"rounds": 5}, {"maxDepth": 3}]
    assert linear.model.objective == pytest.approx(
        fit_reference_logistic(x[:, :2], y, 1, (1, 1))[1]
    )

    for fold, model in enumerate(
        fit_models(data, [(stumps.settings, 0), (stumps.settings, 1)])
    ):
        labels = y[fold::2]
        scores = model.probability(x[fold::2])
        assert stumps.best.roc_auc[fold] == pytest.approx(pairwise_auc(labels, scores))
        assert stumps.best.f1[fold] == pytest.approx(reference_f1(labels, scores))


def test_block_size_is_bounded_for_large_partitions():
    x = np.random.default_rng(6).normal(size=(10_000, 120))
    indices = np.tile(np.arange(120, dtype=np.int32), (len(x), 1))
    features = pa.StructArray.from_arrays(
        [matrix_to_list_array(indices), matrix_to_list_array(x)], ["indices", "values"]
    )
    zeros = np.zeros(len(x), np.int8)
    batch = pa.record_batch(
        {"fold": zeros, "label": zeros, "draw": zeros, "features": features}
    )
    serialized = [
        output["block"][0].as_py()
        for output in training_set._pickled_blocks([batch] * 3)
    ]
    assert max(map(len, serialized)) < 4 << 20
    values = np.concatenate(
        [pickle.loads(block).features.values for block in serialized]
    )
    np.testing.assert_array_equal(values, np.tile(x.ravel(), 3))


def test_logistic_fits_unpack_each_block_once_per_pass(monkeypatch):
    rng = np.random.default_rng(7)
    unpack_calls = []
    row_numbers = SparseRows.row_numbers
    x = rng.normal(size=(200, 5)) * (rng.random((200, 5)) < [1, 0.5, 0.05, 0.05, 0])
    row, column = np.nonzero(x)
    sparse_rows = SparseRows(
        np.searchsorted(row, np.arange(201)), column, x[row, column]
    )
    y = rng.integers(2, size=200)
    design_matrix = np.column_stack([x, np.ones(200)])
    trials = {
        index: linear._TrialPoint(
            rng.normal(size=6), np.array([1.0, 3.0]), None, block_indices
        )
        for index, block_indices in enumerate(
            [None, np.array([2, 0, 5]), np.array([4, 5])]
        )
    }
    monkeypatch.setattr(
        SparseRows, "row_numbers", lambda r: unpack_calls.append(r) or row_numbers(r)
    )
    sums = dict(
        linear._compute_loss_and_derivatives(
            trials, training_set.Block(0, y, y, sparse_rows, places=None)
        )
    )
    assert len(unpack_calls) == 1
    for index, (params, class_weights, _, block_indices) in trials.items():
        weight = class_weights[y]
        p = expit(design_matrix @ params)
        hessian = design_matrix.T * (weight * p * (1 - p)) @ design_matrix
        hessian_block = (
            []
            if block_indices is None
            else hessian[np.ix_(block_indices, block_indices)].ravel()
        )
        loss = -weight @ np.log(np.where(y, p, 1 - p))
        expected = [
            loss,
            *(weight * (p - y) @ design_matrix),
            *hessian.diagonal(),
            *hessian_block,
        ]
        np.testing.assert_allclose(sums[index], expected, rtol=1e-10, atol=1e-12)


def test_linear_models_score_folds_without_exploding_rows(spark, sample):
    x = sample[0]
    rng = np.random.default_rng(8)
    folds = [0, 1, 1]
    models = [
        LinearModel(rng.normal(size=6) / (1 + x.std(axis=0)), 0.3, 0.0) for _ in folds
    ]
    matrix = make_matrix(spark, *sample).withColumn("fold", expr("int(id % 2)"))
    scored_df = score_models(matrix, models, folds)
    assert "Generate" not in scored_df._jdf.queryExecution().optimizedPlan().toString()
    expected = [model.probability(x[fold::2]) for model, fold in zip(models, folds)]
    actual = scored_df.toPandas().sort_values(["position", "id"]).probability
    np.testing.assert_allclose(actual, np.concatenate(expected), rtol=1e-12)


def test_thresholds_are_exact_quantiles_without_caching_rows_twice(data, sample):
    bins = data.bins(32)
    assert not data.rows.is_cached
    for thresholds, values in zip(bins.thresholds, np.sort(sample[0], axis=0).T[:5]):
        zero_index = np.searchsorted(values, 0)
        bin_by_rank = np.insert(
            np.arange(len(values)) * 30 // len(values), zero_index, -1
        )
        values = np.insert(values, zero_index, 0)
        bin_ends = np.flatnonzero(np.diff(bin_by_rank))
        expected = (values[bin_ends] + values[bin_ends + 1]) / 2
        np.testing.assert_array_equal(thresholds[np.isfinite(thresholds)], expected)
    assert np.isinf(bins.thresholds[5]).all()


def test_multiple_ensembles_share_binned_rdd_with_fewer_partitions(
    spark, sample, monkeypatch
):
    fits = [(Boosting(2, seed=n), None) for n in range(6)]
    rdds = []
    build_shards = ensembles._shards
    monkeypatch.setattr(training_set, "MIN_TASK_ROWS", 10)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 6)
    monkeypatch.setattr(
        ensembles, "_shards", lambda *args: rdds.append(build_shards(*args)) or rdds[-1]
    )
    with TrainingSet(
        make_matrix(spark, *sample), "id", "y", expr("int(id % 2)")
    ) as dataset:
        (single_model,), (batched_model, *_) = fit_models(
            dataset, fits[:1]
        ), fit_models(dataset, fits)
    assert [rdd.getNumPartitions() for rdd in rdds] == [6, 4]
    np.testing.assert_array_equal(
        single_model.margin(sample[0]), batched_model.margin(sample[0])
    )


def test_small_blocks_are_merged_by_fold_into_bounded_shards():
    row_ids = np.arange(2_000)
    codes = np.zeros((2_000, 8), np.uint8)
    blocks = [
        ensembles._BinnedBlock(n % 2, row_ids, row_ids * 200 + n, codes, {})
        for n in range(200)
    ]
    shards = list(ensembles._merged(blocks))
    assert (
        len(shards) == 6
        and max(len(shard.codes) for shard in shards) <= ensembles.MAX_SHARD_ROWS
    )
    assert all((shard.draw % 2 == shard.fold).all() for shard in shards)
    draws = np.concatenate([shard.draw for shard in shards])
    np.testing.assert_array_equal(np.sort(draws), np.arange(400_000))


def test_logistic_pass_memory_is_bounded_for_large_partitions():
    indices = np.tile(np.arange(120, dtype=np.int32), (10_000, 1))
    zeros = np.zeros(10_000, np.int8)
    entries = [matrix_to_list_array(indices), matrix_to_list_array(indices + 1.0)]
    features = pa.StructArray.from_arrays(entries, ["indices", "values"])
    batch = pa.record_batch(
        {"fold": zeros, "label": zeros, "draw": zeros, "features": features}
    )
    block = pickle.loads(
        next(training_set._pickled_blocks([batch] * 13))["block"][0].as_py()
    )
    trial = linear._TrialPoint(np.zeros(121), np.ones(2), None, np.arange(121))
    tracemalloc.start()
    dict(linear._compute_loss_and_derivatives({0: trial}, block))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 16 << 20


def test_boosters_train_concurrently_with_forest_batches(data, sample, monkeypatch):
    fits = [
        (settings, fold) for settings in (Forest(4, 3), AdaBoost(2)) for fold in (0, 1)
    ]
    (x, y), boosting_started, batch_sizes = sample, threading.Event(), []

    def fit_after_boosting_starts(dataset, batch):
        batch_sizes.append(len(batch))
        if isinstance(batch[0][0], AdaBoost):
            boosting_started.set()
        assert boosting_started.wait(20)
        return fit_models(dataset, batch)

    monkeypatch.setattr(search, "MAX_WAVE_NODES", 100)
    monkeypatch.setattr(search, "fit_models", fit_after_boosting_starts)
    metrics = list(search._compute_held_out_metrics(data, fits))
    assert sorted(batch_sizes) == [1, 1, 2]
    for (auc, _), model, (_, fold) in zip(
        metrics, fit_models(data, fits), fits, strict=True
    ):
        assert auc == pytest.approx(
            pairwise_auc(y[fold::2], model.probability(x[fold::2]))
        )
