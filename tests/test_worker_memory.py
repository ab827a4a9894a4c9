"""Tests that Python worker memory usage stays bounded regardless of partition size."""

import pickle
import tracemalloc
from contextlib import nullcontext

import numpy as np
import pyarrow as pa
import pytest

from riskloom import runtime
from riskloom.functions.batches import SparseRows
from riskloom.models import binning, training_set
from riskloom.models.fitting import score_models
from riskloom.models.trees import TreeModel, Trees
from riskloom.plans import training
from riskloom.plans.matrices import LabelledMatrices

WIDTH = 120


@pytest.fixture(scope="module")
def matrix(spark):
    """Return 10,000 rows in a single partition, with every feature value set to the row's id."""
    entries = f"sequence(0, {WIDTH - 1}) AS indices, array_repeat(double(id), {WIDTH}) AS values"
    features = f"struct({WIDTH} AS size, {entries}) AS features"
    return spark.range(10_000, numPartitions=1).selectExpr(
        "id", "id % 2 AS y", features
    )


@pytest.fixture(scope="module")
def stump():
    """Return a decision stump that predicts 0.25 for ids below 4,000 and 0.75 otherwise."""
    trees = Trees(
        roots=np.zeros(1, np.int64),
        depth=1,
        feature=np.zeros(3, np.int32),
        threshold=np.array([3_999.5, np.inf, np.inf]),
        missing_left=np.ones(3, bool),
        left=np.array([1, 1, 2]),
        value=np.array([0, 0.25, 0.75]),
    )
    return TreeModel(trees, log_odds=False)


def test_binning_value_counts_do_not_retain_full_blocks():
    rows_per_block = 2_000
    num_blocks = 2 * binning.BLOCKS_PER_BATCH + 1

    def make_block():
        indices = np.tile(np.arange(WIDTH, dtype=np.int32), rows_per_block)
        position_ranges = np.arange(WIDTH).repeat(2).reshape(-1, 2)
        return (
            SparseRows(np.arange(rows_per_block + 1) * WIDTH, indices, indices + 1.0),
            position_ranges,
        )

    tracemalloc.start()
    counts = list(binning._value_counts(make_block() for _ in range(num_blocks)))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 1.5 * binning.BLOCKS_PER_BATCH * rows_per_block * WIDTH * 8
    assert counts == [
        (feature, feature, feature, [feature + 1.0], [blocks_in_batch * rows_per_block])
        for blocks_in_batch in (binning.BLOCKS_PER_BATCH, binning.BLOCKS_PER_BATCH, 1)
        for feature in range(WIDTH)
    ]


def test_tree_scoring_processes_large_batch_in_chunks(matrix, stump, monkeypatch):
    batches = matrix.toArrow().combine_chunks().to_batches()
    monkeypatch.setattr(type(matrix), "mapInArrow", lambda _, func, schema: func)
    score_batches = score_models(matrix, [stump])
    tracemalloc.start()
    scores = np.concatenate([batch["probability"] for batch in score_batches(batches)])
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 8 << 20
    assert scores.tolist() == [0.25] * 4_000 + [0.75] * 6_000


def test_arrow_batch_size_is_bounded_for_block_serialization(
    spark, matrix, monkeypatch
):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"block": [pickle.dumps((len(batch), batch.nbytes))]})

    original_limit = spark.conf.get(runtime.ARROW_BYTES_SETTING)
    monkeypatch.setattr(training_set, "_pickled_blocks", get_batch_sizes)
    with training_set.TrainingSet(matrix, "id", "y") as dataset:
        assert spark.conf.get(runtime.ARROW_BYTES_SETTING) == original_limit
        row_counts, batch_bytes = zip(*dataset.blocks.collect())
    assert sum(row_counts) == 10_000 and max(batch_bytes) < 4 << 20


def test_arrow_batch_size_is_bounded_for_scoring(spark, matrix, stump, monkeypatch):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "received": [batch.nbytes]})

    def fake_predict(df, _):
        return df.mapInArrow(get_batch_sizes, "rows long, received long")

    matrices = nullcontext(LabelledMatrices(None, matrix, matrix))
    monkeypatch.setattr(LabelledMatrices, "open", lambda *_: matrices)
    monkeypatch.setattr(training, "train", lambda *_: [stump])
    monkeypatch.setattr(training, "predict", fake_predict)
    row_counts, batch_bytes = zip(
        *training.fit_boost_regularized(spark, "tables").collect()
    )
    assert sum(row_counts) == 20_000 and max(batch_bytes) < 4 << 20
