"""Data-parallel training passes: tasks compute partial sums and Spark aggregates them.

Any number of models can share a pass, so a search over a hundred models scans the data only as
often as its slowest model requires. Thousands of passes run over the same cached blocks of NumPy
arrays, so they use the RDD API to avoid query planning and row conversion.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Iterable, Mapping
from functools import cache, partial
from itertools import chain
from operator import add
from typing import Any

import numpy as np
from pyspark import RDD

# Approximate limit on the task outputs merged by one reducer; more are aggregated in stages.
FAN_IN = 64
# Above this task count, partial sums are reduced on the executors before being collected.
MAX_COLLECTED_TASKS = 16
# Larger sums are shuffled by model and applied on the executors instead of being collected.
MAX_COLLECTED_BYTES = 16 << 20

SumsByModel = Iterable[tuple[int, np.ndarray]]


def aggregate_sums(
    blocks: RDD, measure: Callable[[Any], SumsByModel]
) -> dict[int, np.ndarray]:
    """Apply `measure` to each block and aggregate the resulting sums by model."""
    partials = blocks.mapPartitionsWithIndex(partial(_task_sums, measure))
    if blocks.getNumPartitions() > MAX_COLLECTED_TASKS:
        partials = _reduce_by_model(partials, lanes=1)
    return _merge_partial_sums(partials.collect())


def is_collected_to_driver(sums_size: int) -> bool:
    """Return whether `run_pass` updates states in place on the driver, not copies on executors."""
    return 8 * sums_size <= MAX_COLLECTED_BYTES


def run_pass[State](
    blocks: RDD,
    states: Mapping[int, State],
    measure: Callable[[Mapping[int, State], Any], SumsByModel],
    advance: Callable[[State, np.ndarray], None],
    sums_size: int,
) -> dict[int, State]:
    """Update each model's state with the sums that `measure` computes over all blocks.

    A block yields at most `sums_size` values across all models. Models with no output from any
    block are omitted from the result. States are serialized in the task closure, so each task
    updates its own copy and is safe to retry.
    """
    measure_block = partial(measure, states)
    update_state = partial(_advance_state, advance, states)
    if is_collected_to_driver(sums_size):
        return dict(map(update_state, aggregate_sums(blocks, measure_block).items()))
    n_partitions = min(len(states), math.ceil(8 * sums_size / MAX_COLLECTED_BYTES))
    partials = blocks.flatMap(measure_block).mapValues(_SparseSums)
    return dict(
        _reduce_by_model(partials, n_partitions)
        .mapValues(_SparseSums.dense)
        .map(update_state)
        .collect()
    )


def _advance_state[State](
    advance: Callable[[State, np.ndarray], None],
    states: Mapping[int, State],
    total: tuple[int, np.ndarray],
) -> tuple[int, State]:
    model_id, sums = total
    advance(states[model_id], sums)
    return model_id, states[model_id]


@cache
def _freeze_worker_gc() -> None:
    """Exclude loaded modules from the garbage collection that a worker runs after every task.

    Scanning them can take longer than the task itself.
    """
    gc.freeze()


def _task_sums(
    measure: Callable[[Any], SumsByModel], task: int, blocks: Iterable
) -> list[tuple[int, _SparseSums]]:
    _freeze_worker_gc()
    totals: dict[int, np.ndarray] = {}
    for model_id, sums in chain.from_iterable(map(measure, blocks)):
        totals[model_id] = totals[model_id] + sums if model_id in totals else sums
    return [(model_id, _SparseSums(sums)) for model_id, sums in totals.items()]


def _merge_partial_sums(
    partials: Iterable[tuple[int, _SparseSums]],
) -> dict[int, np.ndarray]:
    totals: dict[int, np.ndarray] = {}
    for model_id, sums in partials:
        totals[model_id] = (
            totals[model_id] + sums.dense() if model_id in totals else sums.dense()
        )
    return totals


class _SparseSums:
    """Sums stored as a bitmask and nonzero values, as deep tree histograms are mostly zeros."""

    def __init__(self, sums: np.ndarray):
        mask = sums != 0
        self.size = len(sums)
        self.filled = np.packbits(mask)
        self.values = sums.compress(mask)

    def __add__(self, other: _SparseSums) -> _SparseSums:
        return _SparseSums(self.dense() + other.dense())

    def dense(self) -> np.ndarray:
        sums = np.zeros(self.size)
        sums[np.flatnonzero(np.unpackbits(self.filled).view(bool))] = self.values
        return sums


def _reduce_by_model(partials: RDD, lanes: int) -> RDD:
    """Reduce ``(model_id, sums)`` pairs by key into `lanes` partitions.

    If there are more than `FAN_IN` input partitions, pre-aggregate them in groups of that size.
    """

    def key_by_group(partition_id: int, pairs: Iterable) -> Iterable:
        return (((model_id, partition_id // FAN_IN), sums) for model_id, sums in pairs)

    if (n_groups := math.ceil(partials.getNumPartitions() / FAN_IN)) > 1:
        grouped = partials.mapPartitionsWithIndex(key_by_group).reduceByKey(
            add, n_groups * lanes
        )
        partials = grouped.map(lambda pair: (pair[0][0], pair[1]))
    return partials.reduceByKey(add, lanes)
