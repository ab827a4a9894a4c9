"""Learners for gradient boosting, AdaBoost and random forests: row statistics and leaf values.

A learner holds the training state of an ensemble, or of a subset of a forest's trees, between
passes over the data. Each settings class creates its `learners`, builds the `model` from their
trees, and gives an upper bound on the node count in `most_nodes`. Its `max_bins` (3 to 256) is the
maximum number of quantile bins per feature; every bin boundary is a candidate split.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np

from riskloom.functions.batches import expit
from riskloom.models.binning import DEFAULT_BINS, Bins
from riskloom.models.growing import EPSILON, ForestTree, GrowingTree, TreeConstraints
from riskloom.models.shard import Margins, Shard
from riskloom.models.trees import TreeModel, Trees
from riskloom.operators.labels import balanced_weights

TREES_PER_FOREST_LEARNER = 10
# Poisson(1) CDF, which models how often a row appears in a bootstrap sample of a large table.
BOOTSTRAP_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


def _quantize_pairs(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Round pairs to multiples of 2^-30 so sums over millions of rows are order-independent."""
    quantized = np.rint(np.column_stack([gradient, weight]) * 2.0**30) * 2.0**-30
    return quantized.view(np.complex128).ravel()


def _bootstrap_counts(uniform: np.ndarray) -> np.ndarray:
    """Map uniform samples to Poisson counts. The CDF is too short to benefit from binary search."""
    return sum(
        (uniform > cumulative_prob).view(np.int8) for cumulative_prob in BOOTSTRAP_CDF
    )


def _tree_seed(seed: int, tree_index: int) -> int:
    return (seed << 32) + tree_index


class Learner(ABC):
    """Training state: `growing` trees, and `finished` trees not yet added to the stored margins.

    `passes` estimates the total pass count and is only used to schedule learners together.
    """

    uses_margins = True

    def __init__(self, held_out: int | None, growing: list[GrowingTree], passes: int):
        self.held_out = held_out
        self.growing = growing
        self.passes = passes
        self.finished = Trees.join([])

    @property
    def done(self) -> bool:
        return not self.growing

    def sums_size(self, bins: Bins) -> int:
        return sum(tree.sums_size(bins) for tree in self.growing)

    def margins(self, shard: Shard, stored_margins: np.ndarray) -> Margins:
        """Return lazily computed per-row margins that include all finished trees."""
        return Margins(shard, stored_margins, self.finished)

    def measure(self, shard: Shard, margins: Margins) -> np.ndarray:
        """Compute one shard's partial sums for the next training step."""
        return np.concatenate(list(self._sums(shard, margins)))

    def advance(self, sums: np.ndarray, bins: Bins) -> None:
        """Run one training step using the sums aggregated over all shards."""
        for tree in self.growing:
            size = tree.sums_size(bins)
            tree.grow(sums[:size], bins)
            sums = sums[size:]
        self._harvest()

    def forget_histograms(self) -> None:
        for tree in self.growing:
            tree.forget_histograms()

    def take_finished(self) -> Trees:
        finished, self.finished = self.finished, Trees.join([])
        return finished

    def _finish(self, tree: GrowingTree, values: np.ndarray) -> None:
        self.finished = Trees.join([self.finished, tree.with_values(values)])

    @abstractmethod
    def _sums(self, shard: Shard, margins: Margins) -> Iterator[np.ndarray]:
        """Yield each growing tree's partial sums over its sample of the shard."""

    @abstractmethod
    def _harvest(self) -> None:
        """Assign leaf values to completed trees and start new trees."""


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees on log loss, with Newton steps as leaf values.

    Each tree is fitted to the loss gradient of the ensemble so far, in one pass per level.
    """

    rounds: int = 100
    learning_rate: float = 0.1
    max_depth: int | None = 3
    max_leaves: int | None = None
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf_curvature: float = 0.001
    min_leaf_rows: int = 1
    min_gain: float = 0.0
    leaf_penalty: float = 0.0
    positive_weight: float = 1.0
    max_bins: int = DEFAULT_BINS
    seed: int = 42

    def __post_init__(self):
        if not (self.max_depth or self.max_leaves):
            raise ValueError("boosted trees need a depth limit or a leaf budget")

    def most_nodes(self, n_rows: int) -> int:
        leaves = min(
            self.max_leaves or n_rows,
            2**self.max_depth if self.max_depth else n_rows,
            n_rows,
        )
        return self.rounds * 2 * leaves

    def learners(
        self, held_out: int | None, class_counts: tuple[int, int]
    ) -> list[Learner]:
        return [_Booster(self, held_out, class_counts)]

    def model(self, trees: Trees, learners: Sequence[_Booster]) -> TreeModel:
        return TreeModel(trees, learners[0].offset)


class _Booster(Learner):
    def __init__(
        self, settings: Boosting, held_out: int | None, class_counts: tuple[int, int]
    ):
        depth = settings.max_depth or 2 * settings.max_leaves.bit_length()
        super().__init__(held_out, [], settings.rounds * depth)
        self.settings, self.started = settings, 0
        negatives, positives = (max(count, 1e-6) for count in class_counts)
        self.offset = math.log(settings.positive_weight * positives / negatives)
        self.limits = TreeConstraints(
            max_depth=settings.max_depth,
            max_leaves=settings.max_leaves,
            min_leaf_weight=max(settings.min_leaf_curvature, EPSILON),
            min_leaf_rows=settings.min_leaf_rows,
            min_gain=settings.min_gain,
            penalty=settings.leaf_penalty,
            feature_share=settings.feature_share,
        )
        self._harvest()

    def _values(self, tree: GrowingTree) -> np.ndarray:
        gradient, hessian, _ = tree.nodes["sums"].T
        regularized_hessian = (
            np.maximum(hessian, self.limits.min_leaf_weight) + self.limits.penalty
        )
        return self.settings.learning_rate * gradient / regularized_hessian

    def _sums(self, shard: Shard, margins: Margins) -> Iterator[np.ndarray]:
        (tree,), rows = self.growing, shard.rows
        if self.settings.row_share < 1:
            rows = np.flatnonzero(shard.uniform(tree.seed) < self.settings.row_share)

        def compute_gradient_pairs(indices: np.ndarray) -> np.ndarray:
            p = expit(margins.of(indices) + self.offset)
            label = shard.label.take(indices)
            weight = np.where(label, self.settings.positive_weight, 1.0)
            return _quantize_pairs(weight * (label - p), weight * p * (1 - p))

        yield from tree.measure(
            shard, rows, tree.leaves(shard, rows), compute_gradient_pairs
        )

    def _harvest(self) -> None:
        if self.growing and self.growing[0].grown:
            tree = self.growing.pop()
            self._finish(tree, self._values(tree))
        if not self.growing and self.started < self.settings.rounds:
            seed = _tree_seed(self.settings.seed, self.started)
            self.growing.append(GrowingTree(self.limits, seed))
            self.started += 1


@dataclass(frozen=True)
class Stump:
    """An AdaBoost stump: predicts `left_class` at or below the threshold, else `right_class`."""

    feature_index: int
    threshold: float
    left_class: int
    right_class: int
    weighted_error: float
    alpha: float


@dataclass(frozen=True, eq=False)
class AdaBoostModel(TreeModel):
    """A tree model that also records the stump, error and alpha of each boosting round."""

    stumps: Sequence[Stump] = ()


@dataclass(frozen=True)
class AdaBoost:
    """Binary AdaBoost (SAMME; Zhu, Zou, Rosset and Hastie, 2009) with decision stumps.

    The log-odds are twice the alpha-weighted mean of the stump votes (+1 or -1).
    """

    rounds: int = 50
    learning_rate: float = 0.5
    max_bins: int = DEFAULT_BINS

    def most_nodes(self, n_rows: int) -> int:
        return 3 * self.rounds

    def learners(
        self, held_out: int | None, class_counts: tuple[int, int]
    ) -> list[Learner]:
        return [_AdaBooster(self, held_out)]

    def model(self, trees: Trees, learners: Sequence[_AdaBooster]) -> AdaBoostModel:
        stumps = []
        for root, (error, alpha) in zip(trees.roots, learners[0].history):
            left = trees.left[root]
            # If no split improves the fit, the root is a leaf and both sides predict its class.
            right, threshold = (
                (left, 0.0) if left == root else (left + 1, trees.threshold[root])
            )
            classes = int(trees.value[left] > 0), int(trees.value[right] > 0)
            stumps.append(
                Stump(
                    int(trees.feature[root]), float(threshold), *classes, error, alpha
                )
            )
        alpha_sum = sum(stump.alpha for stump in stumps)
        return AdaBoostModel(
            replace(trees, value=2 * trees.value / (alpha_sum or 1)), stumps=stumps
        )


class _AdaBooster(Learner):
    """AdaBoost learner that computes sample weights as ``exp(-y * margin / 2)``, y = +1 or -1."""

    def __init__(self, settings: AdaBoost, held_out: int | None):
        super().__init__(
            held_out, [GrowingTree(TreeConstraints(max_depth=1), 0)], settings.rounds
        )
        self.settings = settings
        self.history: list[tuple[float, float]] = []
        self.log_mean_weight = 0.0

    def _sums(self, shard: Shard, margins: Margins) -> Iterator[np.ndarray]:
        weight = np.exp(
            (0.5 - shard.label) * margins.of(shard.rows) - self.log_mean_weight
        )
        tree = self.growing[0]
        pairs = _quantize_pairs(weight * shard.label, weight)
        yield from tree.measure(
            shard, shard.rows, tree.leaves(shard, shard.rows), pairs.take
        )

    def _harvest(self) -> None:
        tree = self.growing.pop()
        positive_weight, weight, _ = tree.nodes["sums"].T
        misclassified_weight = np.minimum(positive_weight, weight - positive_weight)
        error = max(0.0, float(misclassified_weight[-2:].sum() / weight[0]))
        if error >= 0.5:
            return
        alpha = (
            self.settings.learning_rate * math.log((1 - error) / error)
            if error
            else 1.0
        )
        self.history.append((error, alpha))
        self._finish(tree, np.where(2 * positive_weight > weight, alpha, -alpha))
        self.log_mean_weight += (
            math.log(1 - error + error * math.exp(alpha)) - alpha / 2
        )
        if error and len(self.history) < self.settings.rounds:
            self.growing.append(GrowingTree(tree.limits, 0))


@dataclass(frozen=True)
class Forest:
    """A random forest that averages the weighted positive fractions of its trees' leaves.

    `class_weight` is 'none', 'balanced' (computed on all rows) or 'balanced_subsample' (computed
    on each tree's bootstrap sample).
    """

    trees: int = 100
    max_depth: int = 5
    min_split_rows: int = 2
    min_leaf_rows: int = 1
    class_weight: str = "balanced"
    max_bins: int = DEFAULT_BINS
    seed: int = 42

    def most_nodes(self, n_rows: int) -> int:
        return self.trees * 2 * min(2**self.max_depth, n_rows)

    def learners(
        self, held_out: int | None, class_counts: tuple[int, int]
    ) -> list[Learner]:
        weights = {
            "none": (1.0, 1.0),
            "balanced": balanced_weights(*class_counts),
            "balanced_subsample": None,
        }[self.class_weight]
        limits = TreeConstraints(
            self.max_depth,
            min_leaf_rows=self.min_leaf_rows,
            min_split_rows=self.min_split_rows,
        )
        trees = [
            ForestTree(limits, _tree_seed(self.seed, i), weights)
            for i in range(self.trees)
        ]
        return [
            _ForestLearner(
                held_out,
                trees[start : start + TREES_PER_FOREST_LEARNER],
                self.max_depth,
            )
            for start in range(0, self.trees, TREES_PER_FOREST_LEARNER)
        ]

    def model(self, trees: Trees, learners: Sequence[Learner]) -> TreeModel:
        return TreeModel(replace(trees, value=trees.value / self.trees), log_odds=False)


class _ForestLearner(Learner):
    uses_margins = False

    def _sums(self, shard: Shard, margins: Margins) -> Iterator[np.ndarray]:
        for tree in self.growing:
            counts = _bootstrap_counts(shard.uniform(tree.seed))
            rows = np.flatnonzero(counts > 0)
            pairs = np.empty(len(counts), np.complex128)
            pairs.real, pairs.imag = counts * shard.label, counts
            yield from tree.measure(shard, rows, tree.leaves(shard, rows), pairs.take)

    def _harvest(self) -> None:
        for tree in self.growing:
            if tree.grown:
                positive_weight, weight, _ = tree.nodes["sums"].T
                self._finish(tree, positive_weight / np.maximum(weight, EPSILON))
        self.growing = [tree for tree in self.growing if not tree.grown]


TreeSettings = Boosting | AdaBoost | Forest
