"""Detect benchmark contamination in documents with Wu-Manber multi-pattern search.

Texts are normalized to space-delimited words, so each benchmark window (word n-gram) is a plain
byte pattern. Tasks build the search tables and write them to the shared scratch directory; the
documents are scanned once and never shuffled.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, concat_ws, octet_length

from riskloom.llm import arrays
from riskloom.llm.frames import bounded_slices, with_struct_fields
from riskloom.operators.ranking import running_totals
from riskloom.runtime import new_scratch_path, ship_package
from riskloom.sources import files

OVERLAP_SCHEMA = "n_words long, hit_words array<int>, items array<string>"
BENCHMARK_PART_BYTES = 2 << 20
# With multiple benchmark partitions, a task buffers this much text before loading each in turn.
GATHERED_BYTES = 16 << 20
LANE_BYTES = 512
MAX_HEAD_BYTES = 32

BLANK, BORDER = ord(" "), ord("\n")
# Normalization table: lowercase letters, keep digits and non-ASCII bytes, map the rest to spaces.
WORD_BYTES = np.array(
    [
        bytes([byte]).lower()[0] if byte > 127 or bytes([byte]).isalnum() else BLANK
        for byte in range(256)
    ],
    np.uint8,
)


def mark_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    part_bytes: int = BENCHMARK_PART_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``items`` to every row of `docs`.

    Words are runs of ASCII letters (lowercased), digits and non-ASCII characters. A window is
    `window_words` consecutive words of a benchmark item, or the whole item if it is shorter.
    ``hit_words`` holds the zero-based positions of the words covered by any matching window, and
    ``items`` holds the ids of the matching items as sorted strings.

    The benchmark is indexed in partitions of `part_bytes` plus at most one item, which remain in
    the shared scratch directory until the application exits. Tasks load one partition at a time
    during a single scan of the documents. The result does not depend on the number of partitions.

    Null and blank texts have no words, in either input. Items that share an id are listed once;
    an item with a null id contributes to ``hit_words`` but is not listed. Each document is searched
    independently and in full, regardless of length. Either input may be empty. The three output
    columns overwrite existing columns with the same names.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    ship_package(docs.sparkSession)
    items = _partition_benchmark(benchmark, item_id_col, item_text_col, part_bytes)
    part_files = _write_windows(items, window_words)
    buffer_bytes = GATHERED_BYTES if len(part_files) > 1 else 0

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        load_windows = lru_cache(maxsize=1)(_read_windows)
        for group in _group_slices(bounded_slices(batches), buffer_bytes):
            accumulators = list(map(_OverlapAccumulator, group))
            for part_file in part_files:
                for windows in load_windows(part_file):
                    for accumulator in accumulators:
                        accumulator.add(windows)
            yield from (accumulator.result() for accumulator in accumulators)

    # Mark the UDF nondeterministic so a filter on its result does not run the search again.
    return with_struct_fields(
        docs, arrow_udf(search, OVERLAP_SCHEMA).asNondeterministic()(text_col)
    )


class WuManber:
    """Search for many byte patterns at once (Wu and Manber, 1994).

    The shift table uses only the pattern *heads*: prefixes no longer than the shortest pattern.
    The last block of bytes in the current search window determines how far to shift. On a zero
    shift, the patterns in that block's hash bucket are filtered by their first block and then
    compared with the text.
    """

    def __init__(self, patterns: Sequence[bytes]):
        self._head = min(MAX_HEAD_BYTES, min(map(len, patterns)))
        self._block = min(8, (self._head + 1) // 2)
        last_offset = self._head - self._block
        self._bits = min(
            max((len(patterns) * (last_offset + 1)).bit_length() + 1, 16), 24
        )

        heads = np.frombuffer(
            b"".join(pattern[: self._head] for pattern in patterns), np.uint8
        )
        words = arrays.sliding_uint64(heads)
        starts = np.arange(len(patterns)) * self._head
        self._shifts = np.full(1 << self._bits, last_offset + 1, np.uint8)
        for offset in range(last_offset + 1):
            self._shifts[self._hash(words[starts + offset], self._bits)] = (
                last_offset - offset
            )

        keys = self._bucket_keys(words, starts)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._patterns = [patterns[i] for i in order]

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Yield ``(start, pattern)`` for every match, including overlapping matches."""
        words = arrays.sliding_uint64(np.frombuffer(text, np.uint8))
        starts = self._possible_starts(words)
        keys = self._bucket_keys(words, starts)
        lo = np.searchsorted(self._keys, keys)
        hi = np.searchsorted(self._keys, keys, "right")
        for i in np.flatnonzero(lo < hi):
            for pattern in self._patterns[lo[i] : hi[i]]:
                if text.startswith(pattern, starts[i]):
                    yield starts[i], pattern

    def _possible_starts(self, words: np.ndarray) -> np.ndarray:
        """Return the positions with a zero shift, scanning the text in vectorized lanes."""
        n_positions = len(words) - self._head + 1
        cursors = np.arange(0, n_positions, LANE_BYTES)
        ends = np.minimum(cursors + LANE_BYTES, n_positions)
        candidates = [cursors[:0]]
        while len(cursors):
            shift = self._shifts[
                self._hash(words[cursors + (self._head - self._block)], self._bits)
            ]
            candidates.append(cursors[shift == 0])
            cursors = cursors + np.maximum(shift, 1)
            cursors, ends = cursors[cursors < ends], ends[cursors < ends]
        return np.concatenate(candidates)

    def _bucket_keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        suffix_hash = self._hash(words[starts + (self._head - self._block)], self._bits)
        return suffix_hash << 32 | self._hash(words[starts], 32)

    def _hash(self, words: np.ndarray, bits: int) -> np.ndarray:
        blocks = words & np.uint64((1 << 8 * self._block) - 1)
        return (blocks * arrays.GOLDEN_RATIO >> (64 - bits)).view(np.int64)


class BenchmarkWindows:
    """Search index over the distinct windows of a set of benchmark items."""

    def __init__(self, items: pa.Table, window_words: int):
        words = _TokenizedTexts.of(items["text"].combine_chunks())
        starts = words.starts.tolist()
        ends = words.ends.tolist()
        ids_by_window = defaultdict(list)
        for item_id, (lo, hi) in zip(
            items["id"].to_pylist(), pairwise(words.offsets.tolist())
        ):
            if n := min(window_words, hi - lo):
                for i in range(lo, hi - n + 1):
                    ids_by_window[
                        words.text[starts[i] - 1 : ends[i + n - 1] + 1]
                    ].append(item_id)
        self.items = {
            window: tuple(set(ids) - {None}) for window, ids in ids_by_window.items()
        }

        # The shortest pattern caps every shift, so search for short patterns separately.
        by_length = defaultdict(list)
        for window in self.items:
            by_length[min(len(window), MAX_HEAD_BYTES).bit_length()].append(window)
        self.searches = [WuManber(windows) for windows in by_length.values()]


class _OverlapAccumulator:
    """Accumulate the matches for a batch of texts across benchmark partitions."""

    def __init__(self, texts: pa.Array):
        self._words = _TokenizedTexts.of(texts)
        self._hit = np.zeros(len(self._words.starts), bool)
        self._items = defaultdict(set)

    def add(self, windows: BenchmarkWindows) -> None:
        words, matches = self._words, set()
        for matcher in windows.searches:
            for start, window in matcher.find(words.text):
                first_word = words.starts.searchsorted(start)
                self._hit[first_word : first_word + window.count(BLANK) - 1] = True
                matches.add(
                    (words.offsets.searchsorted(first_word, "right") - 1, window)
                )
        for row, window in matches:
            self._items[row].update(windows.items[window])

    def result(self) -> pa.StructArray:
        words = self._words
        hits = np.flatnonzero(self._hit)
        hit_offsets = np.searchsorted(hits, words.offsets)
        word_positions = hits - np.repeat(words.offsets[:-1], np.diff(hit_offsets))
        items = [
            sorted(self._items.get(row, ())) for row in range(len(hit_offsets) - 1)
        ]
        columns = {
            "n_words": np.diff(words.offsets),
            "hit_words": arrays.to_list_array(
                word_positions.astype(np.int32), hit_offsets
            ),
            "items": pa.array(items, pa.list_(pa.string())),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


class _TokenizedTexts(NamedTuple):
    """Tokenized texts in one buffer: one space between words and at least two between texts."""

    text: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _TokenizedTexts:
        content, offsets = arrays.to_utf8_buffer(texts)
        separators = np.tile([BLANK, BORDER], len(offsets))
        delimited = np.insert(WORD_BYTES[content], np.repeat(offsets, 2), separators)
        normalized = delimited[1:][(delimited[1:] != BLANK) | (delimited[:-1] > BLANK)]
        boundaries = np.flatnonzero(normalized == BORDER)
        normalized[boundaries] = BLANK
        starts, ends = arrays.true_runs(normalized != BLANK)
        return cls(
            normalized.tobytes(), starts, ends, np.searchsorted(starts, boundaries)
        )


def _partition_benchmark(
    benchmark: DataFrame, id_col: str, text_col: str, part_bytes: int
) -> DataFrame:
    """Deduplicate the non-empty items and assign each a ``part`` number by cumulative size."""
    items = benchmark.select(col(id_col).cast("string"), text_col).toDF("id", "text")
    item_bytes = octet_length(concat_ws(" ", "id", "text"))
    with_size = items.filter("text != ''").distinct().withColumn("size", item_bytes)
    with_totals = running_totals(with_size, [], [col("id"), col("text")], ["size"])
    return with_totals.selectExpr(
        "id", "text", f"(size_through - size) DIV {part_bytes} AS part"
    )


def _write_windows(items: DataFrame, window_words: int) -> list[str]:
    """Build and write each partition's window index in a task, and return the file names."""

    def build_index(part: pa.Table) -> pa.Table:
        return pa.table(
            {"windows": [pickle.dumps(BenchmarkWindows(part, window_words))]}
        )

    spark = items.sparkSession
    path = new_scratch_path(spark, "windows")
    indexes = items.groupBy("part").applyInArrow(build_index, "windows binary")
    indexes.write.option("maxRecordsPerFile", 1).parquet(path)
    file_system, directory = files.resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(directory)
    file_names = [
        name for name in files.list_names(spark, path) if name.endswith(".parquet")
    ]
    # Spark distributes the files to the executors, so any file system it supports will work.
    for name in file_names:
        spark.sparkContext.addFile(
            f"{file_system.makeQualified(directory).toString()}/{name}"
        )
    return file_names


def _read_windows(name: str) -> list[BenchmarkWindows]:
    """Load a partition written by `_write_windows`; a task with no items writes an empty file."""
    with pq.ParquetFile(SparkFiles.get(name)) as file:
        return list(
            map(pickle.loads, file.read(use_threads=False)["windows"].to_pylist())
        )


def _group_slices(
    slices: Iterator[pa.Array], min_bytes: int
) -> Iterator[list[pa.Array]]:
    """Buffer slices and yield each group once it reaches `min_bytes`; the last may be smaller."""
    group, group_bytes = [], 0
    for texts in slices:
        group.append(texts)
        group_bytes += texts.nbytes
        if group_bytes >= min_bytes:
            yield group
            group, group_bytes = [], 0
    if group:
        yield group
