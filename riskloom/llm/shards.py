"""Multi-pass corpus processing for jobs that shuffle far more items than there are documents.

Documents are partitioned into shards of a few megabytes, and a shard is identical in every pass.
The items that a pass emits (hashes, text spans) are packed into *messages*: one shuffled row holds
all records from one sender to one address. Replies are routed back by shard number, so an item
needs neither its own row nor a document id.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, expr, lit, pmod

from riskloom.llm.arrays import concat_ranges, run_starts, to_utf8_buffer
from riskloom.llm.frames import null_to_empty, stored
from riskloom.runtime import ship_package
from riskloom.sources.tables import local_table

MESSAGE_SCHEMA = "address int, sender int, size int, records binary"
SHARD_BYTES = 4 << 20
# A key present in every shard is sent once per shard, so past this limit shards get larger instead.
MAX_SHARDS = 1 << 20
ROW_BYTES = 32
MIN_COMPRESS_BYTES = 512

PARTIAL_COUNT_DTYPE = np.dtype([("key", "<u4"), ("count", "u1")])
TOTAL_COUNT_DTYPE = np.dtype([("key", "<u4"), ("count", "<i8")])


class Shard(NamedTuple):
    """Documents sorted by id, nulls last, with their texts concatenated into one buffer."""

    number: int
    among: int
    ids: pa.Array
    content: np.ndarray
    offsets: np.ndarray

    def buckets(self, keys: np.ndarray) -> np.ndarray:
        """Map each 64-bit hash to a bucket address that is the same across all shards."""
        return (keys >> 32) * np.uint64(self.among) >> 32


class ShardedCorpus:
    """Document ids and texts, shuffled into shards once and reused by all passes of a query.

    Rows are assigned to shards by a hash of their id and text. Duplicate rows, such as those missing
    both values, are spread across several shards if they would overflow one.
    """

    def __init__(self, docs: DataFrame, id_col: str, text_col: str, shard_bytes: int):
        spark = docs.sparkSession
        ship_package(spark)
        hashed_df = docs.select(
            col(id_col).cast("long").alias("id"),
            null_to_empty(text_col).cast("binary").alias("text"),
        ).selectExpr(
            "*", "xxhash64(id, text) AS hash", f"length(text) + {ROW_BYTES}L AS bytes"
        )
        with stored(hashed_df.select("hash", "bytes")) as sizes_df:
            total_bytes = sizes_df.agg(F.sum("bytes")).first()[0] or 0
            target_shards = max(
                total_bytes // shard_bytes + 1,
                2 * spark.sparkContext.defaultParallelism,
            )
            self.count = min(target_shards, MAX_SHARDS)
            avg_shard_bytes = total_bytes // self.count + 1
            # Each hot key exceeds the average shard size, so there are fewer hot keys than shards.
            duplicate_bytes_df = sizes_df.groupBy("hash").agg(
                (F.sum("bytes") - F.max("bytes")).alias("bytes")
            )
            hot_keys = (
                duplicate_bytes_df.filter(col("bytes") > avg_shard_bytes)
                .select("hash")
                .collect()
            )

        sharded_df = hashed_df.withColumn("shard", pmod("hash", lit(self.count)))
        if hot_keys:
            hot_keys_df = broadcast(local_table(spark, hot_keys, "hash long"))
            rebalanced_df = self._deal(
                sharded_df.join(hot_keys_df, "hash", "left_semi"), avg_shard_bytes
            )
            sharded_df = sharded_df.join(hot_keys_df, "hash", "left_anti").unionByName(
                rebalanced_df
            )
        self._rows = sharded_df.selectExpr("id", "text", "int(shard) AS shard")

    def _deal(self, duplicates_df: DataFrame, target_bytes: int) -> DataFrame:
        """Spread duplicate rows across consecutive shards in groups of about `target_bytes`.

        Duplicates are counted and regenerated, because a random salt would reassign them on retry.
        """
        num_partitions = int(
            duplicates_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            duplicates_df.groupBy(*duplicates_df.columns)
            .agg(count("*").alias("copies"))
            .withColumn("run", expr(f"greatest({target_bytes} DIV bytes, 1)"))
            .withColumn("before", explode(expr("sequence(0, copies - 1, run)")))
            .withColumn("shard", expr(f"(shard + before DIV run) % {self.count}"))
            .repartition(num_partitions, "shard")
            .withColumn(
                "copy", explode(expr("sequence(1, least(run, copies - before))"))
            )
            .select(*duplicates_df.columns)
        )

    def map(self, func: Callable[[Shard], pa.Table], schema: str) -> DataFrame:
        num_shards = self.count
        return self._rows.groupBy("shard").applyInArrow(
            lambda rows: func(_build_shard(rows, num_shards)), schema
        )

    def map_with(
        self,
        messages: DataFrame,
        func: Callable[[Shard, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like `map`, but also pass `func` the messages addressed to its shard."""
        num_shards = self.count
        cogrouped = self._rows.groupBy("shard").cogroup(messages.groupBy("address"))
        return cogrouped.applyInArrow(
            lambda rows, inbox: func(_build_shard(rows, num_shards), inbox), schema
        )

    def count_keys(self, extract_keys: Callable[[Shard], np.ndarray]) -> DataFrame:
        """Count 64-bit hashes across the corpus and return messages for `corpus_counts` to read.

        Each shard pre-aggregates its keys and receives totals only for those that occur more than once.
        """
        return process_messages(
            self.map(
                lambda shard: _count_shard_keys(shard, extract_keys(shard)),
                MESSAGE_SCHEMA,
            ),
            _merge_partial_counts,
        )


def corpus_counts(shard: Shard, keys: np.ndarray, inbox: pa.Table) -> np.ndarray:
    """Return the corpus-wide count of each of a shard's keys.

    Keys are identified by their bucket plus 32 more bits. About one in ten thousand collides with
    another key and gets the combined count, which never undercounts and is the same in every shard.
    """
    totals, buckets = unpack_messages(inbox, TOTAL_COUNT_DTYPE)
    if not len(totals):
        return np.ones(len(keys), np.int64)
    counted_keys = buckets.astype(np.uint64) << 32 | totals["key"]
    order = np.argsort(counted_keys)
    lookup_keys = shard.buckets(keys) << 32 | keys.astype(np.uint32)
    positions = order.take(
        np.searchsorted(counted_keys[order], lookup_keys), mode="clip"
    )
    return np.where(
        counted_keys[positions] == lookup_keys, totals["count"][positions], 1
    )


def pack_messages(records: np.ndarray, addresses: np.ndarray, sender: int) -> pa.Table:
    """Serialize records into one message row per destination address."""
    order = np.argsort(addresses, kind="stable")
    starts = run_starts(addresses[order])
    content = records.take(order).tobytes()
    byte_offsets = np.append(starts, len(order)) * records.itemsize
    codec = pa.Codec("zstd")
    blocks = (content[start:stop] for start, stop in pairwise(byte_offsets.tolist()))
    payloads = [
        (
            codec.compress(block, asbytes=True)
            if len(block) >= MIN_COMPRESS_BYTES
            else block
        )
        for block in blocks
    ]
    return pa.table(
        {
            "address": addresses[order[starts]].astype(np.int32),
            "sender": np.full(len(starts), sender, np.int32),
            "size": np.diff(byte_offsets).astype(np.int32),
            "records": pa.array(payloads, pa.binary()),
        }
    )


def unpack_messages(inbox: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize message rows and return the records and the sender of each."""
    codec = pa.Codec("zstd")
    sizes = inbox["size"].to_numpy()
    content = b"".join(
        codec.decompress(block, size) if size >= MIN_COMPRESS_BYTES else block
        for block, size in zip(inbox["records"].to_pylist(), sizes.tolist())
    )
    senders = np.repeat(inbox["sender"].to_numpy(), sizes // dtype.itemsize)
    return np.frombuffer(content, dtype), senders


def process_messages(
    messages: DataFrame, func: Callable[[int, pa.Table], pa.Table]
) -> DataFrame:
    """Apply `func` to each address and its messages, and return the messages it emits."""
    return messages.groupBy("address").applyInArrow(
        lambda inbox: func(inbox["address"][0].as_py(), inbox), MESSAGE_SCHEMA
    )


def _build_shard(rows: pa.Table, num_shards: int) -> Shard:
    rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
    content, offsets = to_utf8_buffer(rows["text"].combine_chunks())
    return Shard(
        rows["shard"][0].as_py(),
        num_shards,
        rows["id"].combine_chunks(),
        content,
        offsets,
    )


def _count_shard_keys(shard: Shard, keys: np.ndarray) -> pa.Table:
    keys, counts = np.unique(keys, return_counts=True)
    # Nearly all counts fit in one byte; larger ones are split across several records.
    records_per_key = (counts + 254) // 255
    keys = np.repeat(keys, records_per_key)
    partial_counts = np.empty(len(keys), PARTIAL_COUNT_DTYPE)
    partial_counts["key"] = keys
    partial_counts["count"] = np.minimum(
        np.repeat(counts, records_per_key) - 255 * concat_ranges(0, records_per_key),
        255,
    )
    return pack_messages(partial_counts, shard.buckets(keys), shard.number)


def _merge_partial_counts(bucket: int, inbox: pa.Table) -> pa.Table:
    partial_counts, senders = unpack_messages(inbox, PARTIAL_COUNT_DTYPE)
    _, group_ids = np.unique(partial_counts["key"], return_inverse=True)
    counts = np.bincount(group_ids, partial_counts["count"])[group_ids]
    repeated = np.flatnonzero(counts > 1)
    totals = np.empty(len(repeated), TOTAL_COUNT_DTYPE)
    totals["key"], totals["count"] = partial_counts["key"][repeated], counts[repeated]
    return pack_messages(totals, senders[repeated], bucket)
