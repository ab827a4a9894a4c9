"""Fitting and scoring for all supported model types."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, col, explode, lit, zip_with
from pyspark.sql.types import StructType

from riskloom.functions.batches import (
    Batches,
    SparseRows,
    split_batches,
    dense_batches,
    expit,
    iter_slices,
)
from riskloom.functions.scalar import array_literal, sigmoid
from riskloom.models.ensembles import fit_ensembles
from riskloom.models.learners import TreeSettings
from riskloom.models.linear import LinearModel, Logistic, fit_logistic
from riskloom.models.mllib import Mllib, MllibModel, with_vectors
from riskloom.models.training_set import TrainingSet
from riskloom.models.trees import TreeModel, check_node_limit
from riskloom.operators.metrics import CUTOFF
from riskloom.runtime import run_in_parallel, ship_package

Settings = Logistic | TreeSettings | Mllib
Model = LinearModel | TreeModel | MllibModel
# A (settings, held-out fold) pair. A fold of None trains on all rows.
Fit = tuple[Settings, int | None]
# Rows per batch when scoring linear models; small enough to fit in the CPU cache.
SCORING_BATCH_ROWS = 2_048
# Matrix entries per batch when scoring trees. Densifying them uses several times their size.
SCORING_BATCH_ENTRIES = 1 << 17


def _fit_mllib(data: TrainingSet, fits: Sequence[Fit]) -> list[MllibModel]:
    vectors_df = with_vectors(data.rows).persist()
    try:
        return run_in_parallel(
            data.spark,
            *[partial(settings.fit, vectors_df, fold) for settings, fold in fits],
        )
    finally:
        vectors_df.unpersist()


def fit_models(data: TrainingSet, fits: Sequence[Fit]) -> list[Model]:
    """Fit one model per entry in `fits`.

    Models of the same type share passes over the data, and different types train concurrently.
    """
    models: dict[int, Model] = {}

    def fit_model_type(settings_type, fit_fn) -> None:
        selected = {
            index: fit
            for index, fit in enumerate(fits)
            if isinstance(fit[0], settings_type)
        }
        if selected:
            models.update(zip(selected, fit_fn(data, list(selected.values()))))

    trainers = (
        (Logistic, fit_logistic),
        (TreeSettings, fit_ensembles),
        (Mllib, _fit_mllib),
    )
    run_in_parallel(
        data.spark, *[partial(fit_model_type, *trainer) for trainer in trainers]
    )
    return [models[index] for index in range(len(fits))]


def fit_on(
    matrix: DataFrame, key: str, label_col: str, *settings: Settings
) -> list[Model]:
    """Fit one model per entry in `settings` on all rows of a labelled feature matrix."""
    with TrainingSet(matrix, key, label_col) as data:
        return fit_models(data, [(model_settings, None) for model_settings in settings])


def _score_linear(
    matrix: DataFrame, models: Mapping[int, LinearModel], folds: Sequence[int] | None
) -> DataFrame:
    """Score linear models with a sparse dot product evaluated entirely in the JVM."""
    terms = [[] for _ in range(max(models) + 1)]
    for index, model in models.items():
        terms[index] = [model.intercept, *model.coefficients.tolist()]
    position = col("position")
    weights = array_literal(terms, "array<double>")[position]
    products = zip_with(
        "features.indices", "features.values", lambda i, x: weights[i + 1] * x
    )
    margin = aggregate(products, weights[0], lambda acc, x: acc + x)
    exploded_df = matrix.withColumn("position", explode(array_literal(models, "int")))
    if folds:
        exploded_df = exploded_df.filter(
            col("fold") == array_literal(folds, "int")[position]
        )
    return exploded_df.withColumn("probability", sigmoid(margin)).drop("features")


def _scored_schema(matrix: DataFrame) -> StructType:
    passthrough_fields = [field for field in matrix.schema if field.name != "features"]
    return (
        StructType(passthrough_fields)
        .add("position", "integer")
        .add("probability", "double")
    )


def _score_many_linear(
    matrix: DataFrame, models: Mapping[int, LinearModel], folds: Sequence[int] | None
) -> DataFrame:
    """Score multiple linear models in Arrow batches, unpacking each row only once."""
    ship_package(matrix.sparkSession)
    schema = _scored_schema(matrix)
    broadcast_models = matrix.sparkSession.sparkContext.broadcast(models)

    def score_batches(batches: Batches) -> Batches:
        for batch in (
            b[chunk]
            for b in batches
            for chunk in iter_slices(len(b), SCORING_BATCH_ROWS)
        ):
            rows = SparseRows.of(batch["features"])
            row_indices = rows.row_numbers()
            col_indices = rows.indices.astype(np.intp)
            for position, model in broadcast_models.value.items():
                scored = batch.drop_columns("features")
                fold_mask = slice(None)
                if folds:
                    fold_mask = batch["fold"].to_numpy() == folds[position]
                    scored = scored.filter(fold_mask)
                if len(scored):
                    products = rows.values * model.coefficients.take(col_indices)
                    margin = (
                        np.bincount(row_indices, products, len(rows))[fold_mask]
                        + model.intercept
                    )
                    columns = [np.full(len(scored), position, np.int32), expit(margin)]
                    yield pa.record_batch(
                        [*scored.columns, *columns], names=schema.names
                    )

    return matrix.mapInArrow(score_batches, schema)


def _score_trees(
    matrix: DataFrame, models: Mapping[int, TreeModel], folds: Sequence[int] | None
) -> DataFrame:
    """Score broadcast tree models, densifying only the features used in their splits."""
    check_node_limit(sum(len(model.trees.left) for model in models.values()))
    ship_package(matrix.sparkSession)
    used_features = np.unique(
        np.concatenate([model.trees.feature for model in models.values()])
    )
    reindexed = {
        i: replace(model, trees=model.trees.over(used_features))
        for i, model in models.items()
    }
    broadcast_models = matrix.sparkSession.sparkContext.broadcast(reindexed)

    def score_batches(batches: Batches) -> Batches:
        for batch, x in dense_batches(
            split_batches(batches, SCORING_BATCH_ENTRIES), used_features
        ):
            for position, model in broadcast_models.value.items():
                scored, inputs = batch.drop_columns("features"), x
                if folds:
                    fold_mask = batch["fold"].to_numpy() == folds[position]
                    scored = scored.filter(fold_mask)
                    inputs = x[fold_mask]
                columns = [
                    np.full(len(inputs), position, np.int32),
                    model.probability(inputs),
                ]
                yield pa.record_batch([*scored.columns, *columns], names=schema.names)

    schema = _scored_schema(matrix)
    return matrix.mapInArrow(score_batches, schema)


def score_models(
    matrix: DataFrame, models: Sequence[Model], folds: Sequence[int] | None = None
) -> DataFrame:
    """Score `matrix` with every model, returning one row per input row and model.

    The output contains the non-feature columns, ``position`` (the model index) and ``probability``.
    If `folds` is given, each model scores only the rows whose ``fold`` matches its entry.
    """
    scored_dfs = []
    has_multiple_linear = sum(isinstance(model, LinearModel) for model in models) > 1
    score_linear = _score_many_linear if has_multiple_linear else _score_linear
    for model_type, score_fn in (LinearModel, score_linear), (TreeModel, _score_trees):
        if selected := {
            i: model for i, model in enumerate(models) if isinstance(model, model_type)
        }:
            scored_dfs.append(score_fn(matrix, selected, folds))
    for position, model in enumerate(models):
        if isinstance(model, MllibModel):
            input_df = (
                matrix.filter(col("fold") == folds[position]) if folds else matrix
            )
            scored_dfs.append(
                model.transform(input_df).withColumn("position", lit(position))
            )
    return reduce(DataFrame.unionByName, scored_dfs)


def predict(
    matrix: DataFrame, model: Model, prediction_col: str = "prediction"
) -> DataFrame:
    """Return the non-feature columns, ``probability`` and `prediction_col` (1 above 0.5, else 0)."""
    scored_df = score_models(matrix, [model]).drop("position")
    return scored_df.withColumn(
        prediction_col, (col("probability") > CUTOFF).cast("bigint")
    )
