"""Level-wise tree growth, adding one level per pass over the data.

`measure` runs on every shard and returns partial sums for Spark to aggregate; `grow` then selects
splits from the totals. Split gain follows Newton boosting: ``G^2/(H + penalty)`` summed over both
children, minus that of the parent. When G is the positive-class weight and H is the total weight,
this is the Gini gain.

Histogram subtraction means only the sibling with the lower weight is computed from the rows. The
other sibling's sums are derived by subtracting these from the parent's.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from riskloom.functions.batches import iter_slices
from riskloom.models.binning import Bins
from riskloom.models.shard import Shard
from riskloom.models.trees import Trees
from riskloom.operators.labels import balanced_weights

GRADIENT, WEIGHT, ROWS = range(3)
NODE_DTYPE = np.dtype(
    [
        ("feature", np.int32),
        ("bin", np.float32),
        ("left", np.int32),
        ("depth", np.int32),
        ("gain", np.float64),
        ("sums", np.float64, 3),
    ]
)
# Caps the histograms built per tree in one pass; remaining leaves are deferred to the next pass.
MAX_OPEN_LEAVES = 512
EPSILON = 1e-9
# Candidate splits evaluated per batch; small enough to fit in the CPU cache.
GAINS_PER_BATCH = 1 << 13
# Caps the size of the histograms that a tree caches between passes.
MAX_KEPT_BYTES = 8 << 20

# Maps row indices to their gradient pairs.
GradientPairsFn = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class TreeConstraints:
    """Constraints that determine whether a leaf can be split."""

    max_depth: int | None = None
    max_leaves: int | None = None
    min_leaf_weight: float = EPSILON
    min_leaf_rows: int = 1
    min_split_rows: int = 2
    min_gain: float = 0.0
    penalty: float = 0.0
    feature_share: float = 1.0


def _new_leaves(start: int, depths: np.ndarray) -> np.ndarray:
    leaves = np.zeros(len(depths), NODE_DTYPE)
    leaves["bin"], leaves["left"], leaves["depth"] = (
        np.inf,
        start + np.arange(len(depths)),
        depths,
    )
    return leaves


@lru_cache(maxsize=64)
def _feature_order(seed: int, width: int) -> np.ndarray:
    return np.random.default_rng(seed).permutation(width)


class GrowingTree:
    """An in-progress tree that samples its features once and considers them at every split."""

    def __init__(self, limits: TreeConstraints, seed: int):
        self.limits, self.seed = limits, seed
        self.counted = limits.min_leaf_rows > 1
        self.nodes = _new_leaves(0, np.zeros(1))
        self.waiting = np.zeros(1, int)
        self.forget_histograms()

    def __getstate__(self) -> dict:
        """Omit the cached parent sums when pickling; only split selection needs them."""
        return self.__dict__ | {"_parent_left": None}

    def forget_histograms(self) -> None:
        """Clear the histogram cache so that any copy of the tree can be grown.

        The next pass computes the histograms of all open leaves from the rows.
        """
        self._derived, self._parent_left = np.zeros(0, int), None

    @property
    def open(self) -> np.ndarray:
        """The leaves that the next pass tries to split."""
        return self.waiting[:MAX_OPEN_LEAVES]

    @property
    def measured(self) -> np.ndarray:
        """The open leaves whose histograms must be computed from the rows."""
        is_measured = np.ones(len(self.open), bool)
        is_measured[self._derived] = False
        return self.open[is_measured]

    @property
    def grown(self) -> bool:
        return not len(self.waiting)

    def with_values(self, values: np.ndarray) -> Trees:
        """Return the current tree with the given node values and bin indices as thresholds."""
        nodes = self.nodes
        return Trees(
            roots=np.zeros(1, np.int64),
            depth=int(nodes["depth"].max()),
            feature=nodes["feature"].copy(),
            threshold=nodes["bin"].astype(np.float64),
            missing_left=np.ones(len(nodes), bool),
            left=nodes["left"].astype(np.int64),
            value=values,
        )

    def sums_size(self, bins: Bins) -> int:
        """Return the total number of values produced by `measure`."""
        return 3 * len(self.nodes) + math.prod(self._histogram_shape(bins))

    def leaves(self, shard: Shard, rows: np.ndarray) -> np.ndarray:
        """Return the current leaf index for each of `rows`."""
        return shard.router(self.with_values(np.empty(0)))(rows).ravel()

    def measure(
        self,
        shard: Shard,
        rows: np.ndarray,
        leaf_ids: np.ndarray,
        gradient_fn: GradientPairsFn,
    ) -> list[np.ndarray]:
        """Count the sampled `rows` per leaf and compute sums and histograms for measured leaves."""
        num_nodes = len(self.nodes)
        measured = self.measured
        slot_by_node = np.full(num_nodes, -1)
        slot_by_node[measured] = np.arange(len(measured))
        slots = slot_by_node.take(leaf_ids)
        selected = np.flatnonzero(slots >= 0)
        rows = rows.take(selected)
        slots = slots.take(selected)
        pairs = gradient_fn(rows)
        totals = np.zeros(num_nodes, np.complex128)
        np.add.at(totals, measured.take(slots), pairs)
        counts = np.bincount(leaf_ids, minlength=num_nodes)
        return [
            totals.real,
            totals.imag,
            counts,
            *self._histograms(shard, rows, slots, pairs),
        ]

    def grow(self, sums: np.ndarray, bins: Bins) -> None:
        """Update the leaf sums and apply the highest-gain split to each open leaf."""
        open_leaves = self.open
        num_nodes = len(self.nodes)
        totals = sums[: 3 * num_nodes].reshape(3, num_nodes)
        histograms = sums[3 * num_nodes :].reshape(self._histogram_shape(bins))
        left, features, last_bins = self._splits(histograms, bins)
        left = self._with_derived(left)
        self._complete(totals, left)
        self.nodes["sums"] = totals.T

        best = np.zeros(len(open_leaves), int)
        gain = np.zeros(len(open_leaves))
        for chunk in iter_slices(len(open_leaves), GAINS_PER_BATCH // left.shape[2]):
            best[chunk], gain[chunk] = self._best_splits(
                left[:, chunk], totals[:, open_leaves[chunk], None]
            )
        selected = np.flatnonzero(gain > max(self.limits.min_gain, EPSILON))
        parents = open_leaves[selected]
        best = best[selected]
        self.nodes["feature"][parents] = np.broadcast_to(features, left.shape[1:])[
            selected, best
        ]
        self.nodes["bin"][parents] = last_bins[best]
        self.nodes["gain"][parents] = gain[selected]
        self.waiting = self.waiting[len(open_leaves) :]
        self._add_children(parents, left[:, selected, best].T)
        if self.limits.max_leaves and len(self.nodes) >= 2 * self.limits.max_leaves:
            open_leaves = self._keep_best_splits()[open_leaves]
        self._keep_left_sums(open_leaves, left)

    def _keep_left_sums(self, node_ids: np.ndarray, left: np.ndarray) -> None:
        """Cache the left sums of nodes whose children are both open; -1 marks a pruned node."""
        self.forget_histograms()
        is_open = np.zeros(len(self.nodes) + 1, bool)
        is_open[self.open] = True
        left_child = self.nodes["left"][node_ids]
        weight = self.nodes["sums"][:, WEIGHT]
        cached = np.flatnonzero(
            (node_ids >= 0) & is_open[left_child] & is_open[left_child + 1]
        )
        cached = cached[: MAX_KEPT_BYTES // left[:, 0].nbytes]
        heavier_child = left_child[cached] + (
            weight[left_child[cached] + 1] > weight[left_child[cached]]
        )
        self._derived = np.searchsorted(self.open, heavier_child)
        self._parent_left = left.take(cached, axis=1)

    def _with_derived(self, measured_sums: np.ndarray) -> np.ndarray:
        """Return left sums for all open leaves, using histogram subtraction for unmeasured ones."""
        if not len(self._derived):
            return measured_sums
        left = np.empty((len(measured_sums), len(self.open), measured_sums.shape[2]))
        left[:, np.searchsorted(self.open, self.measured)] = measured_sums
        # A left child has an odd index, and its sibling has the next index.
        siblings = self._derived + self.open[self._derived] % 2 * 2 - 1
        for parent, (child, sibling) in enumerate(
            zip(self._derived.tolist(), siblings.tolist())
        ):
            np.subtract(
                self._parent_left[:, parent], left[:, sibling], out=left[:, child]
            )
        return left

    def _histogram_shape(self, bins: Bins) -> tuple[int, ...]:
        return (
            2 + self.counted,
            bins.columns,
            len(self.open) - len(self._derived),
            bins.count,
        )

    def _histograms(self, shard: Shard, *row_arrays: np.ndarray) -> list[np.ndarray]:
        features = shard.bins.split_feature[self._usable(shard.bins)]
        columns = np.flatnonzero(np.bincount(shard.bins.column.take(features)))
        return shard.histograms(*row_arrays, len(self.measured), columns, self.counted)

    def _usable(self, bins: Bins) -> slice | np.ndarray:
        """Return an indexer for the candidate splits on this tree's sampled features."""
        if self.limits.feature_share >= 1:
            return slice(None)
        order = _feature_order(self.seed, bins.width)[bins.split_feature]
        return order < max(self.limits.feature_share * bins.width, order.min() + 1)

    def _splits(self, histograms: np.ndarray, bins: Bins) -> tuple[np.ndarray, ...]:
        """Return each candidate split's per-leaf left sums, feature and last left bin."""
        candidates = self._usable(bins)
        left = bins.left_sums(histograms, candidates)
        return left, bins.split_feature[candidates], bins.split_bin[candidates]

    def _complete(self, totals: np.ndarray, left: np.ndarray) -> None:
        """Fill in `totals` in place, using the parent split's sums for unmeasured leaves."""
        is_unmeasured = self.nodes["left"] == np.arange(len(self.nodes))
        is_unmeasured[self.measured] = False
        totals[:ROWS, is_unmeasured] = self.nodes["sums"][is_unmeasured, :ROWS].T

    def _may_split(self, leaves: np.ndarray) -> np.ndarray:
        limits, (_, weight, num_rows) = self.limits, leaves["sums"].T
        meets_min_size = (weight >= 2 * limits.min_leaf_weight) & (
            num_rows >= 2 * limits.min_leaf_rows
        )
        return meets_min_size & (leaves["depth"] < (limits.max_depth or np.inf))

    def _best_splits(
        self, left: np.ndarray, totals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each leaf's best split and its gain, which is non-positive if none is valid."""
        limits = self.limits
        right = totals[: len(left)] - left
        is_valid = np.minimum(left[WEIGHT], right[WEIGHT]) >= limits.min_leaf_weight
        if self.counted:
            is_valid &= np.minimum(left[ROWS], right[ROWS]) >= limits.min_leaf_rows

        def score_node(sums: np.ndarray) -> np.ndarray:
            return sums[GRADIENT] ** 2 / (sums[WEIGHT] + (limits.penalty or EPSILON**2))

        scores = (score_node(left) + score_node(right)) * is_valid
        best = scores.argmax(axis=1)
        gain = scores[np.arange(len(best)), best] - score_node(totals).ravel()
        return best, gain * (totals[ROWS].ravel() >= limits.min_split_rows)

    def _add_children(self, parents: np.ndarray, left_sums: np.ndarray) -> None:
        """Append two children per parent and queue those that can be split.

        If rows are not counted per split, children inherit the parent's row count until measured.
        """
        children = _new_leaves(
            len(self.nodes), np.repeat(self.nodes["depth"][parents] + 1, 2)
        )
        children["sums"] = np.repeat(self.nodes["sums"][parents], 2, axis=0)
        child_sums = children["sums"][:, : left_sums.shape[1]]
        child_sums[0::2] = left_sums
        child_sums[1::2] -= left_sums
        self.nodes["left"][parents] = children["left"][0::2]
        self.nodes = np.concatenate([self.nodes, children], dtype=NODE_DTYPE)
        self.waiting = np.concatenate(
            [self.waiting, children["left"][self._may_split(children)]]
        )

    def _keep_best_splits(self) -> np.ndarray:
        """Prune the splits that best-first growth would not reach within ``max_leaves``.

        Returns each node's new index, or -1 if it was pruned.
        """
        nodes = self.nodes
        left = nodes["left"].tolist()
        gain = nodes["gain"].tolist()
        retained, frontier = [0], [(-gain[0], 0)]
        while len(retained) < 2 * self.limits.max_leaves - 1:
            left_child = left[heapq.heappop(frontier)[1]]
            for child in (left_child, left_child + 1):
                retained.append(child)
                if left[child] != child:
                    heapq.heappush(frontier, (-gain[child], child))

        def sum_leaves(node: int) -> np.ndarray:
            child = left[node]
            return (
                nodes["sums"][node]
                if child == node
                else sum_leaves(child) + sum_leaves(child + 1)
            )

        for _, node in frontier:
            nodes[node] = (0, np.inf, node, nodes["depth"][node], 0.0, sum_leaves(node))
        is_retained = np.zeros(len(nodes), bool)
        is_retained[retained] = True
        new_ids = np.cumsum(is_retained) - 1
        self.nodes = nodes[is_retained]
        self.nodes["left"] = new_ids[self.nodes["left"]]
        self.waiting = new_ids[self.waiting[is_retained[self.waiting]]]
        return np.where(is_retained, new_ids, -1)


class ForestTree(GrowingTree):
    """A Gini tree that samples sqrt(feature count) features independently for each split.

    Its gradient pairs hold positive and total row counts. If `class_weights` is None, balanced
    weights are computed from the tree's own sample.
    """

    def __init__(
        self,
        limits: TreeConstraints,
        seed: int,
        class_weights: tuple[float, float] | None,
    ):
        super().__init__(limits, seed)
        self.class_weights = class_weights

    def measure(
        self,
        shard: Shard,
        rows: np.ndarray,
        leaf_ids: np.ndarray,
        gradient_fn: GradientPairsFn,
    ) -> list[np.ndarray]:
        """Extend `GrowingTree.measure` with sums for all leaves, which the class weights need."""
        totals = np.zeros(len(self.nodes), np.complex128)
        np.add.at(totals, leaf_ids, gradient_fn(rows))
        return [
            totals.real,
            totals.imag,
            *super().measure(shard, rows, leaf_ids, gradient_fn)[ROWS:],
        ]

    def _features(self, bins: Bins) -> np.ndarray:
        """Sample candidate features per open leaf, seeded so the driver and executors agree."""
        rng = np.random.default_rng([self.seed, *self.open[:1]])
        max_features = math.isqrt(bins.width)
        order = rng.random((len(self.open), bins.width)).argpartition(
            max_features - 1, axis=1
        )
        return np.sort(order[:, :max_features], axis=1)

    def _keep_left_sums(self, node_ids: np.ndarray, left: np.ndarray) -> None:
        """Skip caching: children sample different features, so parent sums cannot be reused."""

    def _histogram_shape(self, bins: Bins) -> tuple[int, ...]:
        return 2 + self.counted, len(self.open), math.isqrt(bins.width) * bins.count

    def _histograms(self, shard: Shard, *row_arrays: np.ndarray) -> list[np.ndarray]:
        return shard.feature_histograms(
            *row_arrays, self._features(shard.bins), self.counted
        )

    def _splits(self, histograms: np.ndarray, bins: Bins) -> tuple[np.ndarray, ...]:
        left = histograms.reshape(-1, bins.count) @ np.tri(bins.count).T
        last_bins = np.arange(histograms.shape[2]) % bins.count
        features = self._features(bins).repeat(bins.count, axis=1)
        return left.reshape(histograms.shape), features, last_bins

    def _complete(self, totals: np.ndarray, left: np.ndarray) -> None:
        """Apply the class weights, which may be known only once all rows are counted."""
        positives, num_rows = totals[:ROWS].sum(axis=1)
        weights = self.class_weights or balanced_weights(
            float(num_rows - positives), float(positives)
        )
        for sums in (totals, left):
            negatives = (sums[WEIGHT] - sums[GRADIENT]) * weights[0]
            sums[GRADIENT] *= weights[1]
            sums[WEIGHT] = sums[GRADIENT] + negatives

    def _may_split(self, leaves: np.ndarray) -> np.ndarray:
        positive_weight, weight, _ = leaves["sums"].T
        is_impure = (
            np.minimum(positive_weight, weight - positive_weight) > EPSILON * weight
        )
        return super()._may_split(leaves) & is_impure
