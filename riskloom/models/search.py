"""Cross-validated random hyperparameter search over multiple model families at once."""

from __future__ import annotations

import math
import random
from collections import ChainMap
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from statistics import fmean
from typing import Any

from riskloom.models.fitting import Fit, Model, Settings, fit_models, score_models
from riskloom.models.learners import Forest, TreeSettings
from riskloom.models.training_set import TrainingSet
from riskloom.models.trees import MAX_NODES
from riskloom.operators import metrics
from riskloom.runtime import run_in_parallel

# Trial models are fitted, scored and dropped in batches; concurrent batches share this node budget.
MAX_WAVE_NODES = MAX_NODES


@dataclass(frozen=True)
class ModelFamily:
    """A model type and its hyperparameter grid, keyed by the arguments of `settings`."""

    name: str
    settings: Callable[..., Settings]
    grid: Mapping[str, Sequence]

    def first_choice(self) -> Settings:
        """Build settings from the first value of each hyperparameter."""
        return self.settings(**{name: values[0] for name, values in self.grid.items()})

    def draw(self, count: int, seed: int) -> list[dict[str, Any]]:
        """Sample `count` distinct parameter combinations, or all of them if the grid is smaller."""
        size = math.prod(map(len, self.grid.values()))
        param_sets = []
        for index in random.Random(f"{seed}:{self.name}").sample(
            range(size), min(count, size)
        ):
            param_sets.append({})
            for name, values in self.grid.items():
                index, value_index = divmod(index, len(values))
                param_sets[-1][name] = values[value_index]
        return param_sets


@dataclass(frozen=True)
class Trial:
    """One candidate's unweighted metrics on each held-out fold."""

    candidate: int
    params: dict[str, Any]
    roc_auc: Sequence[float | None]
    f1: Sequence[float]

    @property
    def mean_roc_auc(self) -> float | None:
        """Mean ROC-AUC over the folds that contain both classes."""
        valid_aucs = [auc for auc in self.roc_auc if auc is not None]
        return fmean(valid_aucs) if valid_aucs else None


@dataclass(frozen=True)
class SearchResult:
    """The result of a search: all trials, the best trial, and its model refitted on all rows."""

    family: ModelFamily
    trials: Sequence[Trial]
    best: Trial
    model: Model

    @property
    def settings(self) -> Settings:
        return self.family.settings(**self.best.params)


def _max_nodes(data: TrainingSet, settings: Settings, fold: int | None) -> int:
    return (
        settings.most_nodes(data.size(fold))
        if isinstance(settings, TreeSettings)
        else 0
    )


def _batch_fits(
    data: TrainingSet, fits: Mapping[int, Fit], budget: int
) -> Iterator[dict[int, Fit]]:
    batch, batch_nodes = {}, 0
    for index, fit in fits.items():
        max_nodes = _max_nodes(data, *fit)
        if batch and batch_nodes + max_nodes > budget:
            yield batch
            batch, batch_nodes = {}, 0
        batch[index] = fit
        batch_nodes += max_nodes
    if batch:
        yield batch


def _evaluate_in_batches(
    data: TrainingSet, fits: Mapping[int, Fit], budget: int
) -> dict[int, tuple[float | None, float]]:
    df = data.rows.select("label", "fold", "features")
    fit_metrics = {}
    for batch in _batch_fits(data, fits, budget):
        indices, batch_fits = list(batch), list(batch.values())
        scored_df = score_models(
            df, fit_models(data, batch_fits), [fold for _, fold in batch_fits]
        )
        metrics_df = metrics.evaluate(
            scored_df.withColumnRenamed("probability", "score"), ["position"]
        )
        fit_metrics |= {
            indices[row.position]: (row.roc_auc, row.f1) for row in metrics_df.collect()
        }
    return fit_metrics


def _compute_held_out_metrics(
    data: TrainingSet, fits: Sequence[Fit]
) -> Iterator[tuple[float | None, float]]:
    """Compute ROC-AUC and F1 for each fit on its held-out fold.

    Forests fill a batch quickly, so they run concurrently with the other models, whose thousands of
    short passes would otherwise wait for the forests and then leave most cores idle.
    """
    forest_fits = {
        index: fit for index, fit in enumerate(fits) if isinstance(fit[0], Forest)
    }
    other_fits = {
        index: fit for index, fit in enumerate(fits) if index not in forest_fits
    }
    required_nodes = sum(_max_nodes(data, *fit) for fit in other_fits.values())
    other_budget = min(
        required_nodes, MAX_WAVE_NODES // 2 if forest_fits else MAX_WAVE_NODES
    )
    fit_groups = (other_fits, other_budget), (
        forest_fits,
        MAX_WAVE_NODES - other_budget,
    )
    jobs = [partial(_evaluate_in_batches, data, *group) for group in fit_groups]
    fit_metrics = ChainMap(*run_in_parallel(data.spark, *jobs))
    return (fit_metrics.get(index, (None, 0.0)) for index in range(len(fits)))


def random_search(
    data: TrainingSet,
    families: Sequence[ModelFamily],
    candidates: int = 10,
    seed: int = 42,
) -> list[SearchResult]:
    """Cross-validate random candidates from each family and refit each family's best on all rows.

    The best candidate has the highest mean held-out ROC-AUC; ties go to the one sampled first.
    """
    sampled_params = [family.draw(candidates, seed) for family in families]
    fits = [
        (family.settings(**params), fold)
        for family, param_sets in zip(families, sampled_params)
        for params in param_sets
        for fold in range(data.folds)
    ]
    fit_metrics = _compute_held_out_metrics(data, fits)
    trials = [
        [
            Trial(
                candidate, params, *zip(*[next(fit_metrics) for _ in range(data.folds)])
            )
            for candidate, params in enumerate(param_sets, start=1)
        ]
        for param_sets in sampled_params
    ]
    best = [
        max(family_trials, key=lambda trial: trial.mean_roc_auc or 0.0)
        for family_trials in trials
    ]
    refits = [
        (family.settings(**trial.params), None) for family, trial in zip(families, best)
    ]
    return [
        SearchResult(*result)
        for result in zip(families, trials, best, fit_models(data, refits))
    ]
