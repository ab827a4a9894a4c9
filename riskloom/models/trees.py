"""Tree ensembles as flat arrays, the shared format for scoring, storage and explanation."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np

from riskloom.functions.batches import expit

NODE_TYPES = {
    "feature": np.int32,
    "threshold": np.float64,
    "missing_left": np.bool_,
    "left": np.int64,
    "value": np.float64,
}
# Traversals (rows x trees) per batch, sized to fit in the CPU cache.
TRAVERSALS_PER_BATCH = 1 << 14
# Models are collected to the driver and broadcast, at about 30 bytes per node.
MAX_NODES = 16_000_000


def check_node_limit(node_count: int) -> None:
    if node_count > MAX_NODES:
        raise ValueError(
            f"{node_count:,} tree nodes are more than the {MAX_NODES:,} that may be moved"
        )


@dataclass(frozen=True, eq=False)
class Trees:
    """An additive ensemble of binary trees.

    A row is routed to node ``left`` if its ``feature`` is at most ``threshold``, or is NaN and
    ``missing_left`` is set. Otherwise it goes to ``left + 1``. Leaves always route left, back to
    themselves.
    """

    roots: np.ndarray
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    left: np.ndarray
    value: np.ndarray

    @classmethod
    def join(cls, parts: Sequence[Trees]) -> Trees:
        """Concatenate `parts` into a single ensemble."""
        offsets = np.cumsum([0, *(len(part.left) for part in parts)])
        columns = {name: [getattr(part, name) for part in parts] for name in NODE_TYPES}
        columns["left"] = [part.left + offset for part, offset in zip(parts, offsets)]
        columns["roots"] = [part.roots + offset for part, offset in zip(parts, offsets)]
        concatenated = {
            name: np.concatenate([np.empty(0, NODE_TYPES.get(name, np.int64)), *arrays])
            for name, arrays in columns.items()
        }
        return cls(depth=max((part.depth for part in parts), default=0), **concatenated)

    @cached_property
    def _sends_nulls_right(self) -> bool:
        return not self.missing_left.all()

    def leaves(self, x: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        """Return the leaf index in each tree for the selected rows of `x`."""
        flat_x = x.ravel()
        row_offsets = row_indices[:, None] * x.shape[1]
        node = np.tile(self.roots, (len(row_indices), 1))
        for _ in range(self.depth):
            feature_value = flat_x[row_offsets + self.feature[node]]
            go_right = feature_value > self.threshold[node]
            if self._sends_nulls_right:
                go_right |= np.isnan(feature_value) & ~self.missing_left[node]
            node = self.left[node] + go_right
        return node

    def add_up(
        self, get_leaves: Callable[[np.ndarray], np.ndarray], row_count: int
    ) -> np.ndarray:
        """Sum each row's leaf values in batches; `get_leaves` maps row indices to leaf indices."""
        batch_size = max(64, TRAVERSALS_PER_BATCH // max(len(self.roots), 1))
        sums = np.zeros(row_count)
        for start in range(0, row_count, batch_size):
            row_indices = np.arange(start, min(start + batch_size, row_count))
            sums[row_indices] = self.value[get_leaves(row_indices)].sum(axis=1)
        return sums

    def over(self, columns: np.ndarray) -> Trees:
        """Remap feature indices to `columns`, which must be sorted and cover all features used."""
        return replace(
            self, feature=np.searchsorted(columns, self.feature).astype(np.int32)
        )

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.add_up(partial(self.leaves, np.ascontiguousarray(x)), len(x))


@dataclass(frozen=True, eq=False)
class TreeModel:
    """A tree ensemble plus an offset. The margin is log-odds or, for a forest, a probability."""

    trees: Trees
    offset: float = 0.0
    log_odds: bool = True

    def margin(self, x: np.ndarray) -> np.ndarray:
        return self.offset + self.trees.predict(x)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return (
            expit(self.margin(x))
            if self.log_odds
            else np.clip(self.margin(x), 0.0, 1.0)
        )
