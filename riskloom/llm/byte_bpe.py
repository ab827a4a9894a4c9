"""Byte-level BPE encoding and decoding with pretrained merge ranks, without a shuffle.

Candidate merges are held in a bucket priority queue with one bucket per rank, where a hierarchical
bitmap finds the lowest rank in constant time. As a result, a million-byte pre-token costs about as
much per byte as a short word.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession

from riskloom.llm import arrays
from riskloom.llm.frames import sliced_udf
from riskloom.runtime import ship_package
from riskloom.sources import files

# The published pre-tokenization regex for the byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
MAX_RANK_FILE_BYTES = 32 << 20
CACHED_PRE_TOKENS = 1 << 19
MAX_CACHED_CHARS = 48
BIT_MASKS = [1 << bit for bit in reversed(range(256))]


class Tokenizer:
    """Column functions for encoding and decoding with a vocabulary that is broadcast once.

    Special-token strings are encoded as ordinary text. Null texts and lists are treated as empty,
    invalid UTF-8 is replaced with U+FFFD, and texts are never truncated. Each value is processed
    independently of other rows and columns. Letter and digit classes follow the Unicode version of
    the installed ``regex`` package.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        ship_package(spark)
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary(ranks, pattern))

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Load a file of ``<base64 token> <rank>`` lines from a local path or Spark-supported URI.

        Defaults to `DEFAULT_RANK_FILE` in the ``$TOKENIZER_DIR`` directory.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        uri = path if urlsplit(path).scheme else f"file://{Path(path).resolve()}"
        if files.size_in_bytes(spark, uri) > MAX_RANK_FILE_BYTES:
            raise ValueError(f"{path} is larger than {MAX_RANK_FILE_BYTES:,} bytes")
        lines = (
            line.split() for line in files.read_text(spark, uri).splitlines() if line
        )
        return cls(
            spark,
            {base64.b64decode(token): int(rank) for token, rank in lines},
            pattern,
        )

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as arrays of token ids."""
        broadcast_vocab = self._vocabulary
        return sliced_udf(
            lambda texts: broadcast_vocab.value.encode(texts), "array<int>"
        )(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. A null or unknown id raises an error."""
        broadcast_vocab = self._vocabulary
        return sliced_udf(
            lambda id_lists: broadcast_vocab.value.decode(id_lists), "binary"
        )(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one UDF, returning a struct of ``token_ids`` and SHA-256 digests.

        ``ids_sha256`` hashes the ids as little-endian 32-bit integers, and ``decoded_sha256``
        hashes the decoded bytes.
        """
        broadcast_vocab = self._vocabulary

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = broadcast_vocab.value.encode(texts)
            columns = {
                "token_ids": ids,
                "ids_sha256": _sha256_digests(
                    ids.values.to_numpy(), ids.offsets.to_numpy()
                ),
                "decoded_sha256": _sha256_digests(
                    *arrays.to_utf8_buffer(broadcast_vocab.value.decode(ids))
                ),
            }
            return pa.StructArray.from_arrays(list(columns.values()), list(columns))

        schema = "token_ids array<int>, ids_sha256 string, decoded_sha256 string"
        return sliced_udf(encode_and_decode, schema)(text)


class RankQueue:
    """Bucket priority queue of merge positions, ordered by lowest rank, then leftmost position.

    A bitmap of 256-bit words tracks the non-empty buckets, and a summary bitmap tracks the non-zero
    words. Bits are indexed from the most significant end, so find-first-set is one ``bit_length``
    call, and two calls locate the lowest rank.
    """

    __slots__ = ("_buckets", "_summary", "_summary_bits", "_unsorted", "_words")

    def __init__(self, n_ranks: int):
        self._buckets: dict[int, list[int]] = {}
        self._unsorted: set[int] = set()
        self._words = [0] * (n_ranks // 256 + 1)
        self._summary = 0
        self._summary_bits = [1 << bit for bit in reversed(range(len(self._words)))]

    def push(self, rank: int, position: int) -> None:
        if rank in self._buckets:
            self._buckets[rank].append(position)
            self._unsorted.add(rank)
        else:
            self._buckets[rank], word_index = [position], rank >> 8
            self._words[word_index] |= BIT_MASKS[rank & 255]
            self._summary |= self._summary_bits[word_index]

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop every ``(rank, position)`` in priority order, including any pushed mid-iteration."""
        buckets = self._buckets
        words = self._words
        unsorted = self._unsorted
        while summary := self._summary:
            word_index = len(words) - summary.bit_length()
            bit_index = 256 - words[word_index].bit_length()
            rank = word_index * 256 + bit_index

            bucket = buckets[rank]
            if unsorted and rank in unsorted:
                unsorted.remove(rank)
                bucket.sort(reverse=True)
            position = bucket.pop()
            if not bucket:
                del buckets[rank]
                words[word_index] ^= BIT_MASKS[bit_index]
                if not words[word_index]:
                    self._summary = summary ^ self._summary_bits[word_index]
            yield rank, position


class _GenerationalCache(dict):
    """Size-bounded, two-generation cache that memoizes a function for short string keys."""

    def __init__(self, func: Callable[[str], bytes]):
        self._function, self._older = func, {}

    def __missing__(self, key: str) -> bytes:
        value = self._older.pop(key, None) or self._function(key)
        if len(key) <= MAX_CACHED_CHARS:
            if len(self) >= CACHED_PRE_TOKENS:
                self._older = self.copy()
                self.clear()
            self[key] = value
        return value


class Vocabulary:
    """Executor-side BPE encoder and decoder that caches recently used short pre-tokens."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        if len(set(ranks.values())) < len(ranks) or min(ranks.values()) < 0:
            raise ValueError("ranks must be distinct and not negative")
        self._ranks = dict(ranks)
        self._size = max(ranks.values()) + 1
        self._pattern = regex.compile(pattern)
        self._queue = RankQueue(self._size)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        get_packed_ids = self._recent_ids.__getitem__
        encoded = [
            b"".join(map(get_packed_ids, self._pattern.findall(text, concurrent=False)))
            for text in arrays.iter_strings(texts)
        ]
        offsets = arrays.lengths_to_offsets([len(ids) // 4 for ids in encoded])
        return arrays.to_list_array(np.frombuffer(b"".join(encoded), "<i4"), offsets)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        tokens = self._tokens.take(id_lists.flatten())
        if tokens.null_count:
            raise ValueError("a token id is null or not in the vocabulary")
        data, byte_offsets = arrays.to_utf8_buffer(tokens)
        list_offsets = arrays.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        return arrays.to_binary_array(data, byte_offsets[list_offsets])

    def merge(self, piece: bytes) -> list[int]:
        """Encode one pre-token by merging the lowest-ranked adjacent pair until no merge applies.

        Tokens form a doubly linked list indexed by byte position. A queue entry is skipped as
        stale if the pair at its position has changed.
        """
        get_rank = self._ranks.get
        push = self._queue.push
        size = len(piece)
        if (token_id := get_rank(piece)) is not None:
            return [token_id]
        prev_pos = list(range(-1, size + 1))
        next_pos = prev_pos[2:]
        pair_ranks = [None] * size
        for pos in range(size - 1):
            pair_ranks[pos] = rank = get_rank(piece[pos : pos + 2])
            if rank is not None:
                push(rank, pos)

        for rank, pos in self._queue.drain():
            if pair_ranks[pos] != rank:
                continue
            right_pos, left_pos = next_pos[pos], prev_pos[pos]
            next_pos[pos] = end = next_pos[right_pos]
            prev_pos[end] = pos
            pair_ranks[right_pos] = None
            pair_ranks[pos] = right_rank = (
                get_rank(piece[pos : next_pos[end]]) if end < size else None
            )
            if right_rank is not None:
                push(right_rank, pos)
            if left_pos >= 0:
                pair_ranks[left_pos] = left_rank = get_rank(piece[left_pos:end])
                if left_rank is not None:
                    push(left_rank, left_pos)

        ids, pos = [], 0
        while pos < size:
            ids.append(get_rank(piece[pos : next_pos[pos]]))
            pos = next_pos[pos]
        return ids

    def _packed_ids(self, pre_token: str) -> bytes:
        ids = self.merge(pre_token.encode())
        return struct.pack(f"<{len(ids)}i", *ids)

    @cached_property
    def _recent_ids(self) -> _GenerationalCache:
        return _GenerationalCache(self._packed_ids)

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(map(tokens_by_rank.get, range(self._size)), pa.large_binary())


def _sha256_digests(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    segments = (values[start:stop] for start, stop in pairwise(offsets.tolist()))
    return pa.array(
        [hashlib.sha256(segment).hexdigest() for segment in segments], pa.string()
    )
