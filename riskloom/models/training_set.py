"""A labelled feature matrix, partitioned and cached for iterative training."""

from __future__ import annotations

import math
import pickle
import threading
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from riskloom.functions.batches import Batches, SparseRows, split_batches
from riskloom.models.binning import Bins, feature_entry_positions
from riskloom.runtime import collect_at_most, ship_package, small_arrow_batches

# Rows per task: enough to amortize task overhead, few enough to cache as a single partition.
MIN_TASK_ROWS = 8_192
MAX_TASK_ROWS = 131_072
MAX_FOLDS = 100
# Workers process blocks of about this many matrix entries at a time, regardless of partition size.
BLOCK_ENTRIES = 1 << 18
BLOCK_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER


class Block(NamedTuple):
    """Rows from one fold, packed into arrays so training passes need no row conversion."""

    fold: int
    label: np.ndarray
    draw: np.ndarray
    features: SparseRows
    places: np.ndarray


def _pickled_blocks(batches: Batches) -> Batches:
    for batch in split_batches(batches, BLOCK_ENTRIES):
        folds = batch["fold"].to_numpy()
        for fold in np.unique(folds).tolist():
            fold_batch = batch if (folds == fold).all() else batch.filter(folds == fold)
            label = fold_batch["label"].to_numpy()
            key_hash = fold_batch["draw"].to_numpy()
            features = fold_batch["features"]
            block = Block(
                fold,
                label,
                key_hash,
                SparseRows.of(features),
                feature_entry_positions(features),
            )
            yield pa.record_batch({"block": [pickle.dumps(block)]})


class TrainingSet:
    """Evenly partitioned `rows` with ``label``, ``fold``, ``draw`` and ``features`` columns.

    Only `blocks`, the packed form of the same rows, is cached. ``draw`` is a hash of the key that
    drives all row sampling, so sampling is deterministic across task retries. Use as a context
    manager to unpersist the blocks on exit.
    """

    def __init__(
        self,
        matrix_df: DataFrame,
        key: str,
        label: str,
        fold: Column | None = None,
        max_task_rows: int = MAX_TASK_ROWS,
    ):
        self.spark = matrix_df.sparkSession
        self.max_task_rows = max_task_rows
        ship_package(self.spark)
        df = matrix_df.select(
            col(label).cast("tinyint").alias("label"),
            (lit(0) if fold is None else fold).alias("fold"),
            xxhash64(key).alias("draw"),
            "features",
        )
        stats_df = df.groupBy("fold", "label").agg(F.count("*"), F.max("features.size"))
        stats = collect_at_most(
            stats_df, 2 * MAX_FOLDS, "combinations of fold and label"
        )
        if not stats or any(label not in (0, 1) for _, label, _, _ in stats):
            raise ValueError(
                "training needs at least one row, and labels that are 0 or 1"
            )
        self._counts = {(fold, label): count for fold, label, count, _ in stats}
        self.width = max(n_features for *_, n_features in stats)
        if not self.width:
            raise ValueError("training needs at least one matrix column")
        self.folds = 1 + max(fold for fold, _ in self._counts)

        n_cores = self.spark.sparkContext.defaultParallelism
        n_tasks = max(
            2, min(n_cores, self.size() / MIN_TASK_ROWS), self.size() / max_task_rows
        )
        partitions_per_fold = math.ceil(n_tasks / self.folds)
        self.partitions = partitions_per_fold * self.folds
        partition_id = expr(
            f"int(fold * {partitions_per_fold} + pmod(draw, {partitions_per_fold}))"
        )
        repartitioned_df = df.repartitionById(self.partitions, partition_id)
        # A large matrix already keeps all cores busy, so skip the extra shuffle.
        self.rows = repartitioned_df if self.size() <= n_cores * max_task_rows else df
        with small_arrow_batches(self.spark):
            pickled_rdd = repartitioned_df.mapInArrow(
                _pickled_blocks, "block binary"
            ).rdd
        self.blocks = pickled_rdd.map(lambda row: pickle.loads(row.block)).persist(
            BLOCK_STORAGE
        )
        self._bins: dict[int, Bins] = {}
        self._bins_lock = threading.Lock()

    def class_counts(self, held_out: int | None = None) -> tuple[int, int]:
        """Return the negative and positive row counts, excluding the `held_out` fold."""
        train_folds = [fold for fold in range(self.folds) if fold != held_out]
        return tuple(
            sum(self._counts.get((fold, label), 0) for fold in train_folds)
            for label in (0, 1)
        )

    def size(self, held_out: int | None = None) -> int:
        return sum(self.class_counts(held_out))

    def bins(self, max_bins: int) -> Bins:
        """Return the candidate split thresholds, cached per `max_bins` for all tree models."""
        with self._bins_lock:
            if max_bins not in self._bins:
                features_rdd = self.blocks.map(attrgetter("features", "places"))
                self._bins[max_bins] = Bins.fit(
                    self.spark, features_rdd, self.width, max_bins
                )
        return self._bins[max_bins]

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *_) -> None:
        self.blocks.unpersist()
