"""Feature binning for trees: compute candidate split thresholds and encode matrix rows as bins.

A binned row is a short sequence of one-byte *codes*. A continuous feature gets its own code, while
binary flags and one-hot indicators are bundled into a shared code, so a single histogram update
covers all of them. A binned row is about a twentieth of the size of its matrix row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from functools import cached_property
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, expr

from riskloom.functions.batches import SparseRows
from riskloom.models.trees import Trees
from riskloom.operators.ranking import running_totals
from riskloom.runtime import ScratchTable, run_in_parallel

# The number of possible code values caps the bins per feature. Each pass sends that many sums per
# code column and active leaf, so cost grows linearly with the bin count.
DEFAULT_BINS = 32
BIN_COUNTS = range(3, 257)
# Minimum gap between a threshold and the value below it, relative to the largest absolute value.
THRESHOLD_TOLERANCE = 1e-8
# Tasks pre-aggregate value counts over this many blocks at a time; Spark sums the partial counts.
BLOCKS_PER_BATCH = 16
COUNTS_SCHEMA = """
    feature int, first_place int, last_place int, value array<double>, copies array<bigint>
"""


def _thresholds(spans: list[tuple[float, float]]) -> list[float]:
    """Return midpoints between bins, shifted to avoid splitting values on rounding error."""
    tolerance = THRESHOLD_TOLERANCE * max(
        abs(bound) for span in spans for bound in span
    )
    gaps = [(lower, upper) for (_, lower), (upper, _) in pairwise(sorted(spans))]
    return sorted(
        {max((lower + upper) / 2, lower + tolerance) for lower, upper in gaps}
    )


def feature_entry_positions(features: pa.StructArray) -> np.ndarray:
    """Return the distinct (feature, position among the row's stored entries) pairs of nonzeros."""
    indices = features.field("indices")
    values = features.field("values").flatten().to_numpy()
    offsets = indices.offsets.to_numpy() - indices.offsets[0].as_py()
    positions = np.arange(len(values)) - offsets[:-1].repeat(np.diff(offsets))
    pairs = indices.flatten().to_numpy().astype(np.int64) << 32 | positions
    return np.column_stack(np.divmod(pc.unique(pairs[values != 0]).to_numpy(), 1 << 32))


def _value_counts(blocks: Iterable[tuple[SparseRows, np.ndarray]]) -> Iterator[tuple]:
    """Yield one `COUNTS_SCHEMA` row per feature for each batch of blocks.

    Blocks are streamed one at a time, and only their values are buffered until they are counted.
    """
    for _, batch in groupby(
        enumerate(blocks), lambda item: item[0] // BLOCKS_PER_BATCH
    ):
        values = defaultdict(list)
        positions = defaultdict(list)
        for _, (rows, pairs) in batch:
            # Downcast because NumPy uses radix sort for small integer types.
            keys = rows.indices.astype(np.min_scalar_type(rows.indices.max(initial=0)))
            grouped_values = rows.values.take(keys.argsort(kind="stable"))
            sizes = np.bincount(keys)
            features = np.flatnonzero(sizes).tolist()
            for feature, feature_values in zip(
                features, np.split(grouped_values, sizes[features].cumsum())
            ):
                values[feature].append(feature_values)
            for feature, position in pairs.tolist():
                positions[feature].append(position)
        for feature, feature_positions in positions.items():
            distinct, counts = np.unique(
                np.concatenate(values.pop(feature)), return_counts=True
            )
            yield feature, min(feature_positions), max(
                feature_positions
            ), distinct.tolist(), counts.tolist()


def _compute_quantile_cuts(
    counts_df: DataFrame, num_features: int, max_bins: int
) -> list[list[float]]:
    """Compute per-feature thresholds that isolate zero and split other values at exact quantiles."""
    distinct_df = (
        counts_df.selectExpr("feature", "inline(arrays_zip(value, copies))")
        .groupBy("feature", "value")
        .agg(F.sum("copies").alias("copies"))
    )
    cumulative_df = running_totals(distinct_df, ["feature"], [asc("value")], ["copies"])
    quantile_index = expr(
        f"(copies_through - copies) * {max_bins - 2} DIV copies_total"
    )
    bins = cumulative_df.groupBy("feature", quantile_index, col("value") > 0)
    spans = [[(0.0, 0.0)] for _ in range(num_features)]
    for feature, *_, min_value, max_value in bins.agg(
        F.min("value"), F.max("value")
    ).collect():
        spans[feature].append((min_value, max_value))
    return list(map(_thresholds, spans))


def _exclusive_features(counts_df: DataFrame) -> list[list[int]]:
    """Group features that always occupy the same entry position and so are mutually exclusive."""
    positions = (
        counts_df.groupBy("feature")
        .agg(F.min("first_place"), F.max("last_place"))
        .collect()
    )
    groups = defaultdict(list)
    for feature, first, last in sorted(positions):
        groups[first if first == last else f"only {feature}"].append(feature)
    return list(groups.values())


def _bundle_features(
    exclusive_groups: Iterable[Sequence[int]], cuts: Sequence[Sequence], max_bins: int
) -> Iterator[tuple[int, list]]:
    """Pack mutually exclusive features into bundles that fit one code; yield (num_states, bundle)."""
    for features in exclusive_groups:
        num_states, bundle = 1, []
        for feature in features:
            if num_states + len(cuts[feature]) > max_bins:
                yield num_states, bundle
                num_states, bundle = 1, []
            num_states += len(cuts[feature])
            bundle.append(feature)
        yield num_states, bundle


class Bins:
    """Per-feature thresholds and the mapping between feature bins and a row's codes.

    Feature f is in bin ``bin_of[f, code]``, for the row's code in column ``column[f]``. The
    candidate splits, one per threshold, are listed by feature in `split_feature` and `split_bin`.
    """

    def __init__(
        self,
        cuts: Sequence[Sequence[float]],
        exclusive_groups: Iterable[Sequence[int]],
        count: int = DEFAULT_BINS,
    ):
        self.width, self.count = len(cuts), count
        self.thresholds = np.full((self.width, self.count), np.inf)
        for feature, feature_cuts in enumerate(cuts):
            self.thresholds[feature, : len(feature_cuts)] = feature_cuts
        is_candidate = np.isfinite(self.thresholds)
        # Keep at least one candidate, even for an all-zero matrix where it never splits anything.
        is_candidate[0, 0] = True
        self.split_feature, self.split_bin = np.nonzero(is_candidate)

        self.column = np.zeros(self.width, np.intp)
        self.bin_of = np.zeros((self.width, self.count), np.uint8)
        self._code_of = np.zeros((self.width, self.count), np.uint8)
        cardinalities = [1]
        for num_states, bundle in sorted(
            _bundle_features(exclusive_groups, cuts, count), reverse=True
        ):
            if min(cardinalities) * num_states > self.count:
                cardinalities.append(1)
            column = next(
                i
                for i, num_codes in enumerate(cardinalities)
                if num_codes * num_states <= self.count
            )
            self._place(bundle, num_states, column, stride=cardinalities[column])
            cardinalities[column] *= num_states
        self.columns = len(cardinalities)

    def _place(
        self, bundle: Sequence[int], num_states: int, column: int, stride: int
    ) -> None:
        """Encode a bundle as a mixed-radix digit of a column's code; 0 means all its features are zero."""
        digit = np.arange(self.count) // stride % num_states
        next_digit = 1
        for feature in bundle:
            zero_bin, last_bin = np.searchsorted(
                self.thresholds[feature], [0.0, np.inf]
            )
            nonzero_bins = np.delete(np.arange(last_bin + 1), zero_bin)
            feature_digits = next_digit + np.arange(last_bin)
            digit_to_bin = np.full(num_states, zero_bin)
            digit_to_bin[feature_digits] = nonzero_bins
            self.column[feature], self.bin_of[feature] = column, digit_to_bin[digit]
            self._code_of[feature, nonzero_bins] = feature_digits * stride
            next_digit += last_bin

    @classmethod
    def fit(
        cls,
        spark: SparkSession,
        blocks: RDD,
        num_features: int,
        max_bins: int = DEFAULT_BINS,
    ) -> Bins:
        """Fit in one pass over `blocks`, pairs of matrix rows and their `feature_entry_positions`."""
        if max_bins not in BIN_COUNTS:
            raise ValueError(
                f"max_bins must be between {BIN_COUNTS[0]} and {BIN_COUNTS[-1]}"
            )
        counts_rdd = blocks.mapPartitions(_value_counts)
        df = spark.createDataFrame(counts_rdd, COUNTS_SCHEMA, verifySchema=False)
        with ScratchTable(df) as counts_df:
            cuts, exclusive_groups = run_in_parallel(
                spark,
                lambda: _compute_quantile_cuts(counts_df, num_features, max_bins),
                lambda: _exclusive_features(counts_df),
            )
        return cls(cuts, exclusive_groups, max_bins)

    def codes(self, rows: SparseRows) -> np.ndarray:
        """Encode matrix rows using a vectorized binary search over all their entries."""
        feature = rows.indices.astype(np.intp)
        positions = feature * self.count
        thresholds = self.thresholds.ravel()
        remaining = self.count
        while half := remaining // 2:
            positions += (thresholds[half - 1 :].take(positions) < rows.values) * half
            remaining -= half
        codes = np.zeros((len(rows), self.columns), np.uint8)
        flat_indices = rows.row_numbers() * self.columns + self.column.take(feature)
        np.add.at(codes.ravel(), flat_indices, self._code_of.ravel().take(positions))
        return codes

    @cached_property
    def _split_masks(self) -> tuple[np.ndarray, np.ndarray]:
        """Per-column masks of the codes that go left at each split, and each split's flat index."""
        column = self.column[self.split_feature]
        order = np.argsort(column, kind="stable")
        positions = np.empty_like(order)
        positions[order] = np.arange(len(order)) - np.searchsorted(
            column[order], column[order]
        )
        masks = np.zeros((self.columns, self.count, self.count))
        masks[column, :, positions] = (
            self.bin_of[self.split_feature] <= self.split_bin[:, None]
        )
        return masks, column * self.count + positions

    def left_sums(
        self, histograms: np.ndarray, splits: slice | np.ndarray
    ) -> np.ndarray:
        """Return the left-child sums for each channel, node and candidate split in `splits`."""
        left_masks, flat_indices = self._split_masks
        num_channels, _, num_nodes, _ = histograms.shape
        sums = np.empty((num_channels, num_nodes, self.columns, self.count))
        np.matmul(histograms, left_masks, out=sums.swapaxes(1, 2))
        flat_sums = sums.reshape(num_channels, num_nodes, self.columns * self.count)
        return flat_sums.take(flat_indices[splits], axis=2, mode="clip")

    def decode(self, trees: Trees) -> Trees:
        """Convert the trees' split thresholds from bin indices to raw feature values."""
        last_bin = np.minimum(trees.threshold, self.count - 1).astype(int)
        return replace(trees, threshold=self.thresholds[trees.feature, last_bin])
