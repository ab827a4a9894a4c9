"""Word-shingle sets sorted by ascending document frequency, for adaptive prefix filtering."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm import arrays, shards
from riskloom.llm.shards import Shard

SETS_SCHEMA = "doc_id long, size long, set_key binary, matches int, prefix array<long>, shared array<long>"
MAX_MATCHES = 32
LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def ordered_sets(
    corpus: shards.ShardedCorpus, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return one row per document, with the ``size`` of its set of 64-bit shingle hashes.

    Shingles are sorted by document frequency. Those unique to the document come first and are
    only counted; ``shared`` lists the rest. Any set that meets the similarity threshold contains
    at least ``matches`` shingles from this set's ``prefix``, a leading slice of ``shared``.
    Identical sets have the same ``set_key``; it is null if a set shares too few shingles to match.
    """
    if shingle_size < 1:
        raise ValueError("a shingle needs at least one word")
    counts_df = corpus.count_keys(lambda shard: shingle_sets(shard, shingle_size)[0])
    return corpus.map_with(
        counts_df, _ShingleSorter(shingle_size, threshold).describe, SETS_SCHEMA
    )


def shingle_sets(shard: Shard, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's distinct shingle hashes in ascending order, and the document offsets."""
    hashes, offsets = _word_hashes(shard.content, shard.offsets)
    word_counts = np.diff(offsets)
    # Zero-pad each document so shingles never span documents and a short text still yields one.
    padded = np.insert(hashes, np.repeat(offsets[1:], shingle_size - 1), 0)
    shingles = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for position in range(shingle_size):
        shingles = arrays.mix64(shingles + padded[position : position + len(shingles)])
    starts = offsets[:-1] + np.arange(len(word_counts)) * (shingle_size - 1)
    stops = starts + np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    sorted_shingles = (
        np.sort(shingles[start:stop]) for start, stop in zip(starts, stops)
    )
    sets = [values[arrays.run_starts(values)] for values in sorted_shingles]
    return np.concatenate(sets), arrays.lengths_to_offsets(
        [len(values) for values in sets]
    )


def cheapest_match_count(other_doc_counts: np.ndarray, min_prefix_len: int) -> int:
    """Choose the required prefix overlap with the lowest estimated cost (Wang, Li and Feng, 2012).

    `other_doc_counts` is the number of other documents containing each shared shingle, and the
    first `min_prefix_len` shingles form the shortest prefix. Each extra required match extends the
    prefix by one shingle, which adds to the cost of every candidate. In return, at most
    postings / matches candidates pass the filter, and each of those needs a full set comparison.
    """
    postings = np.cumsum(
        other_doc_counts[: min_prefix_len + MAX_MATCHES - 1], dtype=float
    )[min_prefix_len - 1 :]
    matches = np.arange(1, len(postings) + 1)
    num_candidates = postings[0]
    num_to_verify = np.minimum(num_candidates, postings / matches)
    return int(
        matches[
            np.argmin(num_candidates * matches + num_to_verify * len(other_doc_counts))
        ]
    )


@dataclass(frozen=True)
class _ShingleSorter:
    words: int
    threshold: Fraction

    def describe(self, shard: Shard, inbox: pa.Table) -> pa.Table:
        shingles, offsets = shingle_sets(shard, self.words)
        doc_freqs = shards.corpus_counts(shard, shingles, inbox)
        set_keys, matches, prefixes, shared = zip(
            *(
                self._order(shingles[start:stop], doc_freqs[start:stop])
                for start, stop in pairwise(offsets.tolist())
            )
        )
        return pa.table(
            {
                "doc_id": shard.ids,
                "size": np.diff(offsets),
                "set_key": pa.array(set_keys, pa.binary()),
                "matches": pa.array(matches, pa.int32()),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                "shared": pa.array(shared, pa.list_(pa.int64())),
            }
        )

    def _order(self, shingles: np.ndarray, doc_freqs: np.ndarray) -> tuple:
        order = np.flatnonzero(doc_freqs > 1)
        min_prefix_len = len(order) - ceil(self.threshold * len(shingles)) + 1
        if min_prefix_len <= 0 or not len(shingles):
            return None, None, None, None
        order = order[np.argsort(doc_freqs[order], kind="stable")]
        shared = shingles[order].view(np.int64)
        matches = cheapest_match_count(doc_freqs[order] - 1, min_prefix_len)
        set_key = hashlib.blake2b(shingles, digest_size=16).digest()
        return set_key, matches, shared[: min_prefix_len + matches - 1], shared


def _word_hashes(
    content: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word, and the document offsets into those hashes."""
    normalized = LOWER_CASE[np.insert(content, offsets[1:], ord(" "))]
    starts, ends = arrays.true_runs(IS_WORD_BYTE[normalized])
    blocks_per_word = (ends - starts + 7) // 8
    block_starts = np.repeat(starts, blocks_per_word) + 8 * arrays.concat_ranges(
        0, blocks_per_word
    )
    remaining = (np.repeat(ends, blocks_per_word) - block_starts).view(np.uint64)
    word_blocks = arrays.sliding_uint64(normalized)[block_starts] << (
        64 - 8 * np.minimum(remaining, 8)
    )
    block_hashes = arrays.mix64(
        arrays.mix64(word_blocks) + remaining * arrays.GOLDEN_RATIO
    )
    hashes = np.add.reduceat(
        block_hashes, arrays.lengths_to_offsets(blocks_per_word)[:-1]
    )
    return hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))
