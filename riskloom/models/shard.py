"""Shards of binned rows, which a task processes one at a time, and their histogram aggregations.

Each row's (gradient, weight) *pair* is packed into one complex number so that NumPy can add both
to a histogram in a single operation.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from riskloom.functions.batches import iter_slices
from riskloom.models.binning import Bins
from riskloom.models.trees import Trees

# Histogram entries accumulated per batch, sized to fit in the CPU cache.
ENTRIES_PER_BATCH = 1 << 14
# Exceeds any sum of integer weights in a shard, so its multiples pack a row count into that sum.
ROW_UNIT = 2.0**26


class Shard:
    """A chunk of the binned table. `rows` holds all row indices; methods accept any subset."""

    def __init__(
        self, label: np.ndarray, draw: np.ndarray, codes: np.ndarray, bins: Bins
    ):
        self.label, self.bins = label, bins
        self.rows = np.arange(len(label))
        self._draw = draw.view(np.uint64)
        self._codes = codes

    def uniform(self, seed: int) -> np.ndarray:
        """Return a uniform value in [0, 1) per row, determined only by the row key and `seed`."""
        mult_a, mult_b = np.random.SeedSequence(seed).generate_state(
            2, np.uint64
        ) | np.uint64(1)
        hashed = self._draw * mult_a
        hashed = (hashed ^ (hashed >> np.uint64(32))) * mult_b
        return (hashed >> np.uint64(11)).view(np.int64) * 2.0**-53

    def router(self, trees: Trees) -> Callable[[np.ndarray], np.ndarray]:
        """Build a function that maps rows to their leaves in trees that split on bin indices."""
        goes_right = self.bins.bin_of[trees.feature] > trees.threshold[:, None]
        # A row's state is node * bin count; adding its bin code gives the index of the next state.
        next_state = ((trees.left[:, None] + goes_right) * self.bins.count).ravel()
        column = self.bins.column[trees.feature].repeat(self.bins.count)
        node_ids = np.arange(len(trees.left)).repeat(self.bins.count)
        codes = self._codes.ravel()

        def find_leaves(rows: np.ndarray) -> np.ndarray:
            leaf_ids = np.empty((len(trees.roots), len(rows)), np.intp)
            for batch in iter_slices(len(rows), ENTRIES_PER_BATCH // 2):
                row_offsets = rows[batch] * self.bins.columns
                state = trees.roots[:, None] * self.bins.count
                for _ in range(trees.depth):
                    state = next_state.take(
                        state + codes.take(row_offsets + column.take(state))
                    )
                leaf_ids[:, batch] = node_ids.take(state)
            return leaf_ids.T

        return find_leaves

    def predict(self, trees: Trees, rows: np.ndarray) -> np.ndarray:
        find_leaves = self.router(trees)
        return trees.add_up(lambda batch: find_leaves(rows.take(batch)), len(rows))

    def histograms(
        self,
        rows: np.ndarray,
        node_ids: np.ndarray,
        pairs: np.ndarray,
        n_nodes: int,
        columns: np.ndarray,
        with_counts: bool,
    ) -> list[np.ndarray]:
        """Compute sums by channel, column, node and bin code. Only `columns` are populated."""
        sums = np.zeros(self.bins.columns * n_nodes * self.bins.count, np.complex128)
        counts = np.zeros(len(sums) * with_counts, np.int64)
        offsets = (columns * n_nodes + np.arange(n_nodes)[:, None]) * self.bins.count
        for batch in iter_slices(len(rows), 2 * ENTRIES_PER_BATCH // len(columns)):
            cells = offsets.take(node_ids[batch], axis=0)
            codes = self._codes.take(rows[batch], axis=0)
            cells += (
                codes
                if len(columns) == self.bins.columns
                else codes.take(columns, axis=1)
            )
            np.add.at(sums, cells.ravel(), pairs[batch].repeat(len(columns)))
            if with_counts:
                np.add.at(counts, cells.ravel(), 1)
        return [sums.real, sums.imag, counts]

    def feature_histograms(
        self,
        rows: np.ndarray,
        node_ids: np.ndarray,
        pairs: np.ndarray,
        features: np.ndarray,
        with_counts: bool,
    ) -> list[np.ndarray]:
        """Sum integer `pairs` by channel, node, feature and bin, using each node's `features`."""
        sums = np.zeros(features.size * self.bins.count, np.complex128)
        columns = self.bins.column[features].T.copy()
        lookup_offsets = features.T.copy() * self.bins.count
        codes = self._codes.ravel()
        bin_lookup = self.bins.bin_of.ravel()
        for batch in iter_slices(len(rows), ENTRIES_PER_BATCH // 4):
            nodes = node_ids[batch]
            row_offsets = rows[batch] * self.bins.columns
            offsets = nodes * (len(columns) * self.bins.count)
            values = pairs[batch] + with_counts * ROW_UNIT
            for i, (column, lookup_offset) in enumerate(zip(columns, lookup_offsets)):
                bins = bin_lookup.take(
                    lookup_offset.take(nodes)
                    + codes.take(column.take(nodes) + row_offsets)
                )
                np.add.at(sums[i * self.bins.count :], offsets + bins, values)
        if not with_counts:
            return [sums.real, sums.imag]
        counts = np.floor(sums.real / ROW_UNIT)
        return [sums.real - counts * ROW_UNIT, sums.imag, counts]


class Margins(NamedTuple):
    """A shard's `stored` margins plus newer `trees`, evaluated lazily for the requested rows."""

    shard: Shard
    stored: np.ndarray
    trees: Trees

    def of(self, rows: np.ndarray) -> np.ndarray:
        stored = self.stored.take(rows)
        return (
            stored + self.shard.predict(self.trees, rows)
            if len(self.trees.roots)
            else stored
        )
