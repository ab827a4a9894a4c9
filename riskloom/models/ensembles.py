"""Distributed training of tree ensembles on Spark.

Rows are binned once and stay distributed across the cluster as packed blocks. In each pass, every
task computes gradient histograms over its partition for all ensembles at once, Spark aggregates
the histograms by ensemble, and splits are selected from the totals. Finished trees are periodically
added to per-row margins in a new checkpoint, which keeps both the cost of a pass and the work lost
on executor failure constant. Every fit uses this code path, regardless of row count.
"""

from __future__ import annotations

import math
from collections import ChainMap, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, Broadcast

from riskloom.functions.batches import iter_slices
from riskloom.models.binning import Bins
from riskloom.models.learners import Learner, TreeSettings
from riskloom.models.passes import SumsByModel, is_collected_to_driver, run_pass
from riskloom.models.shard import Margins, Shard
from riskloom.models.training_set import BLOCK_STORAGE, Block, TrainingSet
from riskloom.models.trees import TreeModel, Trees
from riskloom.runtime import run_in_parallel
from riskloom.sources import files

# Caps the size of a shard's bin codes, so a very wide matrix gets fewer rows per shard.
MAX_SHARD_BYTES = 16 << 20
MAX_SHARD_ROWS = 70_000
# Margins are checkpointed once traversing finished trees has cost a task as much as a checkpoint
# would: roughly this many steps, plus one per stored byte.
MAX_WALK_STEPS = 20_000_000
# Each pass sends its in-progress trees to every task. Above this node count, the remaining forests
# are deferred to later passes.
MAX_PASS_NODES = 1_000_000
# Maximum number of concurrent booster groups. Forests use up to a third as many.
MAX_GROUPS = 6

# Maps each learner index to the learner's final state and all of its trees.
TrainedLearners = dict[int, tuple[Learner, list[Trees]]]


class _BinnedBlock(NamedTuple):
    """Binned rows from one fold, with the stored margins of the learners that train on them."""

    fold: int
    label: np.ndarray
    draw: np.ndarray
    codes: np.ndarray
    margins: Mapping[int, np.ndarray]


@dataclass(frozen=True)
class _TreeTrainingTask:
    bins: Broadcast[Bins]

    def encode(self, block: Block) -> Iterator[_BinnedBlock]:
        bins = self.bins.value
        for rows in iter_slices(len(block.label), MAX_SHARD_BYTES // bins.columns):
            codes = bins.codes(block.features[rows])
            yield _BinnedBlock(
                block.fold, block.label[rows], block.draw[rows], codes, {}
            )

    def measure(
        self, learners: Mapping[int, Learner], rows: _BinnedBlock
    ) -> SumsByModel:
        for index, margins in self._margins(learners, rows).items():
            yield index, learners[index].measure(margins.shard, margins)

    def advance(self, learner: Learner, sums: np.ndarray) -> None:
        learner.advance(sums, self.bins.value)

    def with_new_margins(
        self, learners: Mapping[int, Learner], rows: _BinnedBlock
    ) -> _BinnedBlock:
        margins = self._margins(learners, rows).items()
        return rows._replace(
            margins={index: m.of(m.shard.rows) for index, m in margins}
        )

    def _margins(
        self, learners: Mapping[int, Learner], rows: _BinnedBlock
    ) -> dict[int, Margins]:
        shard = Shard(rows.label, rows.draw, rows.codes, self.bins.value)
        zeros = np.zeros(len(rows.label))
        return {
            index: learner.margins(shard, rows.margins.get(index, zeros))
            for index, learner in learners.items()
            if learner.held_out != rows.fold
        }


def _merged(blocks: Iterable[_BinnedBlock]) -> Iterator[_BinnedBlock]:
    """Merge each fold's blocks into shards to amortize the fixed cost of building histograms."""

    def concat_blocks(parts: Sequence[_BinnedBlock]) -> _BinnedBlock:
        folds, *arrays, _ = zip(*parts)
        return _BinnedBlock(folds[0], *map(np.concatenate, arrays), {})

    buffers = defaultdict(list)
    for block in blocks:
        buffered_rows = sum(len(part.label) for part in buffers[block.fold])
        max_rows = min(MAX_SHARD_ROWS, MAX_SHARD_BYTES // block.codes.shape[1])
        if buffered_rows and buffered_rows + len(block.label) > max_rows:
            yield concat_blocks(buffers.pop(block.fold))
        buffers[block.fold].append(block)
    yield from map(concat_blocks, buffers.values())


def _shards(data: TrainingSet, work: _TreeTrainingTask, groups: int) -> RDD:
    """Bin the training rows and return them as an RDD of shards.

    Each task sends its own histograms, so fewer partitions are used when there are many `groups`.
    """
    binned = data.blocks.flatMap(work.encode)
    num_partitions = data.partitions
    cores = data.spark.sparkContext.defaultParallelism
    target_tasks = max(
        2 * cores / groups, data.size() / data.max_task_rows, 2 * data.folds
    )
    if (
        num_tasks := data.folds * math.ceil(target_tasks / data.folds)
    ) < num_partitions:

        def assign_partitions(
            index: int, blocks: Iterable[_BinnedBlock]
        ) -> Iterator[tuple[int, _BinnedBlock]]:
            for offset, block in enumerate(blocks, start=index):
                yield block.fold * tasks_per_fold + offset % tasks_per_fold, block

        tasks_per_fold = num_tasks // data.folds
        binned = (
            binned.mapPartitionsWithIndex(assign_partitions)
            .partitionBy(num_tasks, int)
            .values()
        )
    return binned.mapPartitions(_merged)


def _store(blocks: RDD) -> RDD:
    blocks.persist(BLOCK_STORAGE).checkpoint()
    blocks.count()
    return blocks


def _release_blocks(data: TrainingSet, blocks: RDD) -> None:
    """Unpersist `blocks` and delete the checkpoint created by `_store`."""
    file_system, path = files.resolve_hadoop_path(
        data.spark, blocks.unpersist().getCheckpointFile()
    )
    file_system.delete(path, True)


def _select_next_learners(active: Mapping[int, Learner]) -> dict[int, Learner]:
    selected, num_nodes = {}, 0
    for index, learner in sorted(active.items()):
        if learner.uses_margins or num_nodes < MAX_PASS_NODES:
            selected[index] = learner
            num_nodes += sum(len(tree.nodes) for tree in learner.growing)
    return selected


def _group_by_pass_count(
    learners: Mapping[int, Learner], count: int
) -> list[dict[int, Learner]]:
    """Group learners with similar pass counts into at most `count` groups of roughly equal work.

    A group submits jobs until its slowest learner finishes, so slow learners are grouped together.
    """
    groups, assigned_passes = defaultdict(dict), 0
    total_passes = sum(learner.passes for learner in learners.values())
    for index, learner in sorted(learners.items(), key=lambda item: -item[1].passes):
        groups[assigned_passes * count // (total_passes + 1)][index] = learner
        assigned_passes += learner.passes
    return list(groups.values())


def _group_learners(learners: Mapping[int, Learner]) -> list[dict[int, Learner]]:
    """Group boosters separately from forests, whose long passes and large sums would delay them."""
    boosters = {
        index: learner for index, learner in learners.items() if learner.uses_margins
    }
    forests = {
        index: learner for index, learner in learners.items() if index not in boosters
    }
    forest_groups = math.ceil(MAX_GROUPS / 3) if boosters else 1
    return _group_by_pass_count(boosters, MAX_GROUPS) + _group_by_pass_count(
        forests, forest_groups
    )


def _run_training_pass(
    blocks: RDD, work: _TreeTrainingTask, selected: Mapping[int, Learner]
) -> dict[int, Learner]:
    def total_sums_size() -> int:
        return sum(learner.sums_size(work.bins.value) for learner in selected.values())

    def clear_histograms(learners: Mapping[int, Learner]) -> dict[int, Learner]:
        for learner in learners.values():
            learner.forget_histograms()
        return dict(learners)

    if is_collected_to_driver(total_sums_size()):
        return run_pass(blocks, selected, work.measure, work.advance, total_sums_size())
    # Splits are selected on the executors, and cached histograms are not sent in either direction.
    selected = clear_histograms(selected)
    return clear_histograms(
        run_pass(blocks, selected, work.measure, work.advance, total_sums_size())
    )


def _grow_in_passes(
    data: TrainingSet,
    work: _TreeTrainingTask,
    shards: RDD,
    learners: Mapping[int, Learner],
) -> TrainedLearners:
    active, bins, traversal_steps = dict(learners), work.bins.value, 0
    trained: TrainedLearners = {
        index: (learner, []) for index, learner in active.items()
    }
    blocks = shards
    rows_per_task = data.size() / shards.getNumPartitions()
    try:
        while active:
            selected = _select_next_learners(active)
            updated = _run_training_pass(blocks, work, selected)
            active = {index: active[index] for index in active.keys() - selected.keys()}
            active |= {
                index: learner for index, learner in updated.items() if not learner.done
            }

            # A booster retains its finished trees until the checkpointed margins include them.
            boosters = {
                index: learner
                for index, learner in active.items()
                if learner.uses_margins
            }
            traversal_steps += sum(
                len(b.finished.roots) * b.finished.depth for b in boosters.values()
            )
            row_bytes = bins.columns + 8 * len(boosters)
            if (
                boosters
                and (traversal_steps - row_bytes) * rows_per_task > MAX_WALK_STEPS
            ):
                stale_blocks = blocks
                blocks = _store(blocks.map(partial(work.with_new_margins, boosters)))
                if stale_blocks is not shards:
                    _release_blocks(data, stale_blocks)
                boosters, traversal_steps = {}, 0
            for index in updated.keys() - boosters.keys():
                trained[index] = updated[index], [
                    *trained[index][1],
                    updated[index].take_finished(),
                ]
    finally:
        if blocks is not shards:
            _release_blocks(data, blocks)
    return trained


def fit_ensembles(
    data: TrainingSet, fits: Sequence[tuple[TreeSettings, int | None]]
) -> list[TreeModel]:
    """Fit one model per (settings, held-out fold) pair. A fold of None trains on all rows.

    Learners with the same bins share the binned rows. They are split into a few concurrent groups,
    and the learners in each group share passes over the data.
    """
    index_ranges, learners_by_bins = [], {}
    for settings, held_out in fits:
        start = index_ranges[-1].stop if index_ranges else 0
        model_learners = settings.learners(held_out, data.class_counts(held_out))
        index_ranges.append(range(start, start + len(model_learners)))
        learners_by_bins.setdefault(settings.max_bins, {}).update(
            zip(index_ranges[-1], model_learners)
        )

    sc, jobs = data.spark.sparkContext, []
    with ExitStack() as stack:
        for max_bins, learners in learners_by_bins.items():
            work, groups = _TreeTrainingTask(
                sc.broadcast(data.bins(max_bins))
            ), _group_learners(learners)
            shards = _store(_shards(data, work, len(groups) or 1))
            stack.callback(_release_blocks, data, shards)
            jobs += [
                partial(_grow_in_passes, data, work, shards, group) for group in groups
            ]
        trained = ChainMap(*run_in_parallel(data.spark, *jobs))

    models = []
    for (settings, _), indices in zip(fits, index_ranges):
        binned_trees = Trees.join(
            [trees for index in indices for trees in trained[index][1]]
        )
        trees = data.bins(settings.max_bins).decode(binned_trees)
        models.append(settings.model(trees, [trained[index][0] for index in indices]))
    return models
