"""Exact substring deduplication across documents using longest-previous-factor (LPF) arrays.

A *window* is the first `min_bytes` bytes of a suffix. Its *anchor* is its minimizer: the minimum
hash among its substrings of about half that length. Equal windows have equal anchors. Adjacent
windows usually share an anchor and are shuffled together as a *segment*. The search takes four
passes and never builds the suffix array of the whole corpus:

1. Count anchors across the corpus. A window with a unique anchor has no duplicate.
2. Each shard sends the first occurrence of each window to its anchor's bucket. To avoid skew,
   windows with a hot anchor are partitioned by a hash of all their bytes instead.
3. Each bucket sorts its suffixes and finds those with a full-length match in an earlier document.
4. Each shard propagates these matches to its local duplicates and removes the covered bytes.

Hashes are used only to group suffixes; every match is verified by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from riskloom.functions.batches import iter_slices
from riskloom.llm import arrays, shards
from riskloom.llm.shards import Shard

RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
MATCH_DTYPE = np.dtype([("start", "<u4"), ("windows", "<u2")])
HOT_ANCHOR_COUNT = 1 << 14
SUFFIXES_PER_SORT = 1 << 16
WINDOWS_PER_SCAN = 1 << 15
NO_ID = np.iinfo(np.int64).max


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = shards.SHARD_BYTES,
    hot_anchor_count: int = HOT_ANCHOR_COUNT,
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8 length), ``removed`` (maximal
    end-exclusive byte ranges) and ``kept`` (the remaining bytes; removal may split a character).
    Substrings are matched against the original input and never cross document boundaries.
    `shard_bytes` and `hot_anchor_count` control task size and do not affect the result.

    A null text is treated as empty, and texts shorter than `min_bytes` are unchanged. Repeats
    within one text, or among rows with the same id, are retained. Null ids sort last. Texts are
    never truncated, other columns are ignored, and empty input produces empty output.
    """
    if not 8 <= min_bytes <= 1024:
        raise ValueError("min_bytes must be between 8 and 1,024")
    corpus = shards.ShardedCorpus(docs, id_col, text_col, shard_bytes)
    search = _RepeatedSpanSearch(min_bytes, hot_anchor_count)
    counts = corpus.count_keys(lambda shard: search.segments(shard).anchor)
    candidates = corpus.map_with(counts, search.send_candidates, shards.MESSAGE_SCHEMA)
    matches = shards.process_messages(candidates, search.find_later_copies)
    return corpus.map_with(matches, search.cut, RESULT_SCHEMA)


def longest_previous_factors(
    content: np.ndarray, positions: np.ndarray, ranks: np.ndarray, max_length: int
) -> np.ndarray:
    """Return each suffix's longest match length with a lower-ranked one, up to `max_length` bytes.

    The best match is the nearest lower-ranked suffix on either side in lexicographic order
    (Crochemore and Ilie, 2008). Using positions as ranks gives the standard LPF array.
    """
    # Randomize the order of equal suffixes to keep the search for the nearest lower rank short.
    order = np.random.default_rng(0).permutation(len(positions))
    prefixes = sliding_window_view(content, max_length)[positions[order]]
    lex_order = np.argsort(prefixes.view(f"S{max_length}").ravel())
    order = order[lex_order]
    prefixes = prefixes[lex_order]

    mismatches = np.ones((len(order) + 1, max_length + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:-1, :max_length])
    lcp = mismatches.argmax(axis=1)
    ranks = ranks[order]
    left_lcp = _match_with_previous_smaller(ranks, lcp[:-1])
    right_lcp = _match_with_previous_smaller(ranks[::-1], lcp[:0:-1])[::-1]
    factors = np.empty(len(order), np.int64)
    factors[order] = np.maximum(left_lcp, right_lcp)
    return factors


def _match_with_previous_smaller(ranks: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with the previous lower-ranked one.

    Uses pointer jumping to find the minimum of `lcp` between the two.
    """
    previous = np.arange(len(ranks)) - 1
    min_lcp = lcp.copy()
    active = np.arange(len(ranks))
    while len(active):
        active = active[
            (min_lcp[active] > 0) & (ranks[previous[active]] >= ranks[active])
        ]
        predecessors = previous[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[predecessors])
        previous[active] = previous[predecessors]
    return min_lcp


class _Segments(NamedTuple):
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> _Segments:
        return _Segments(*(column[indexer] for column in self))

    def positions(self) -> np.ndarray:
        return arrays.concat_ranges(self.start, self.windows)


@dataclass(frozen=True)
class _RepeatedSpanSearch:
    """Executor-side logic for each of the four passes."""

    min_bytes: int
    hot_anchor_count: int

    @property
    def anchor_bytes(self) -> int:
        return max(self.min_bytes // 16, 1) * 8

    @property
    def reach(self) -> int:
        """Number of anchor candidates per window, and thus the most windows that can share one."""
        return self.min_bytes - self.anchor_bytes + 1

    @property
    def layout(self) -> np.dtype:
        text_field = ("text", "u1", self.reach + self.min_bytes - 1)
        return np.dtype(
            [("anchor", "<u2"), ("id", "<i8"), *MATCH_DTYPE.descr, text_field]
        )

    def segments(self, shard: Shard) -> _Segments:
        """Group a shard's windows into runs of up to `reach` with the same anchor and document."""
        changes, anchors = self._anchor_changes(shard.content)
        doc_starts = shard.offsets[:-1]
        stop = np.maximum(shard.offsets[1:] - self.min_bytes + 1, doc_starts)
        bounds = np.sort(np.concatenate([changes, doc_starts, stop]), kind="stable")
        start, length = bounds[:-1], np.diff(bounds)
        within_doc = start < stop[np.searchsorted(doc_starts, start, "right") - 1]
        start = start[within_doc]
        length = length[within_doc]

        n_chunks = -(-length // self.reach)
        offsets = arrays.concat_ranges(0, n_chunks) * self.reach
        start = np.repeat(start, n_chunks) + offsets
        length = np.repeat(length, n_chunks) - offsets
        anchor = arrays.mix64(anchors[np.searchsorted(changes, start, "right") - 1])
        return _Segments(start, np.minimum(length, self.reach), anchor)

    def send_candidates(self, shard: Shard, messages: pa.Table) -> pa.Table:
        segments = self.segments(shard)
        counts = shards.corpus_counts(shard, segments.anchor, messages)
        is_duplicate = self._local_matches(
            shard, segments, age=lambda positions: positions
        )

        regular = segments.take((counts > 1) & (counts <= self.hot_anchor_count))
        offsets = arrays.lengths_to_offsets(regular.windows)[:-1]
        regular = regular.take(
            ~np.logical_and.reduceat(is_duplicate[regular.positions()], offsets)
        )
        hot = segments.take(counts > self.hot_anchor_count).positions()
        hot = hot[~is_duplicate[hot]]
        rehashed = _Segments(
            hot, np.ones_like(hot), self._window_hashes(shard.content, hot)
        )
        candidates = _Segments(*map(np.concatenate, zip(regular, rehashed)))
        return shards.pack_messages(
            self._records(shard, candidates),
            shard.buckets(candidates.anchor),
            shard.number,
        )

    def find_later_copies(self, bucket: int, messages: pa.Table) -> pa.Table:
        records, senders = shards.unpack_messages(messages, self.layout)
        content = records.view(np.uint8)
        text_offset = self.layout.fields["text"][1]
        order = np.argsort(records["anchor"], kind="stable")
        group_bounds = np.append(
            arrays.run_starts(records["anchor"][order]), len(order)
        )
        suffix_counts = np.diff(
            arrays.lengths_to_offsets(records["windows"][order])[group_bounds]
        )

        is_duplicate = np.zeros(len(content), bool)
        for chunk in arrays.slices_by_weight(suffix_counts, SUFFIXES_PER_SORT):
            rows = order[group_bounds[chunk.start] : group_bounds[chunk.stop]]
            windows = records["windows"][rows]
            positions = arrays.concat_ranges(
                rows * records.itemsize + text_offset, windows
            )
            doc_ids = np.repeat(records["id"][rows], windows)
            factors = longest_previous_factors(
                content, positions, doc_ids, self.min_bytes
            )
            is_duplicate[positions] = factors == self.min_bytes

        starts, ends = arrays.true_runs(is_duplicate)
        rows, offsets = np.divmod(starts - text_offset, records.itemsize)
        matches = np.empty(len(rows), MATCH_DTYPE)
        matches["start"], matches["windows"] = (
            records["start"][rows] + offsets,
            ends - starts,
        )
        return shards.pack_messages(matches, senders[rows], bucket)

    def cut(self, shard: Shard, messages: pa.Table) -> pa.Table:
        matches, _ = shards.unpack_messages(messages, MATCH_DTYPE)
        size, offsets = len(shard.content), shard.offsets
        is_duplicate = arrays.coverage_mask(
            size, matches["start"], matches["start"] + matches["windows"]
        )
        _, id_ranks = np.unique(
            shard.ids.fill_null(NO_ID).to_numpy(), return_inverse=True
        )

        def rank_windows(positions: np.ndarray) -> np.ndarray:
            # A known duplicate represents its earlier copy, so rank it just before its document.
            return 2 * id_ranks[_rows_at(shard, positions)] - is_duplicate[positions]

        is_duplicate |= self._local_matches(shard, self.segments(shard), rank_windows)
        starts, ends = arrays.true_runs(is_duplicate)
        removed = arrays.coverage_mask(size, starts, ends + self.min_bytes - 1)

        bounds = np.union1d(np.concatenate(arrays.true_runs(removed)), offsets)
        starts = bounds[:-1][removed[bounds[:-1]]]
        ends = bounds[1:][removed[bounds[:-1]]]
        doc_starts = offsets[_rows_at(shard, starts)]
        span_offsets = np.searchsorted(starts, offsets)
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        kept_offsets = offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets]
        return pa.table(
            {
                "doc_id": shard.ids,
                "n_bytes": np.diff(offsets),
                "removed": arrays.to_list_array(spans, span_offsets),
                "kept": arrays.to_binary_array(shard.content[~removed], kept_offsets),
            }
        )

    def _anchor_changes(self, content: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window positions where the anchor changes, and the anchor at each."""
        all_words = arrays.sliding_uint64(content)
        positions = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.uint64)]
        for chunk in iter_slices(len(content) - self.min_bytes + 1, WINDOWS_PER_SCAN):
            words = all_words[chunk.start : chunk.stop + self.min_bytes - 8].copy()
            hashes = np.zeros(len(words) - self.anchor_bytes + 8, np.uint64)
            for offset in range(0, self.anchor_bytes, 8):
                hashes ^= words[offset : offset + len(hashes)]
                hashes *= arrays.GOLDEN_RATIO
            width = 1
            while step := min(width, self.reach - width):
                hashes = np.minimum(hashes[:-step], hashes[step:])
                width = width + step
            changes = arrays.run_starts(hashes)
            positions.append(changes + chunk.start)
            anchors.append(hashes[changes])
        return np.concatenate(positions), np.concatenate(anchors)

    def _local_matches(
        self, shard: Shard, segments: _Segments, age: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return a mask of the windows that duplicate a lower-ranked window in the same shard.

        `age` maps window positions to ranks. Suffixes are sorted in bounded chunks that are the
        same in every pass. Duplicates in different chunks are matched in their bucket, like
        duplicates in different shards.
        """
        segments = segments.take(np.argsort(segments.anchor, kind="stable"))
        sizes = np.diff(arrays.run_starts(segments.anchor), append=len(segments.anchor))
        segments = segments.take(np.repeat(sizes > 1, sizes))
        is_duplicate = np.zeros(len(shard.content), bool)
        for chunk in arrays.slices_by_weight(segments.windows, SUFFIXES_PER_SORT):
            starts = segments.take(chunk).positions()
            factors = longest_previous_factors(
                shard.content, starts, age(starts), self.min_bytes
            )
            is_duplicate[starts] = factors == self.min_bytes
        return is_duplicate

    def _window_hashes(self, content: np.ndarray, positions: np.ndarray) -> np.ndarray:
        words = arrays.sliding_uint64(content)
        hashes = np.zeros(len(positions), np.uint64)
        for offset in [*range(0, self.min_bytes - 8, 8), self.min_bytes - 8]:
            hashes = arrays.mix64(hashes ^ words[positions + offset])
        return hashes

    def _records(self, shard: Shard, segments: _Segments) -> np.ndarray:
        records = np.zeros(len(segments.start), self.layout)
        records["anchor"] = segments.anchor
        records["id"] = shard.ids.fill_null(NO_ID).to_numpy()[
            _rows_at(shard, segments.start)
        ]
        records["start"], records["windows"] = segments.start, segments.windows
        for windows in np.unique(segments.windows):
            rows = np.flatnonzero(segments.windows == windows)
            size = windows + self.min_bytes - 1
            substrings = sliding_window_view(shard.content, size)
            records["text"][rows, :size] = substrings[segments.start[rows]]
        return records


def _rows_at(shard: Shard, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(shard.offsets, positions, "right") - 1
