"""Deterministic, hash-based splits and folds of exact size.

Rows are ordered by a seeded digest of their key. Instead of a global sort, a few counting passes
find the cutoff digest for each split; rows are then assigned by comparing against that constant.
Rows with the same key always go to the same split.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Hashable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, substring, when

from riskloom.functions.scalar import seeded_digest
from riskloom.runtime import collect_at_most

DIGITS_PER_PASS = 3
DIGEST_LENGTH = 32
HEX_UPPER_BOUND = "g"
MAX_BUCKETS = 1_000_000

Buckets = dict[tuple[Hashable, str], list[tuple[str, int]]]


def _count_buckets(
    digests_df: DataFrame, prefixes: set[str], prefix_length: int
) -> Buckets:
    """For each stratum and digest prefix, return the row counts of its sub-buckets in sorted order."""
    counts_df = (
        digests_df.filter(substring("digest", 1, prefix_length).isin(list(prefixes)))
        .groupBy("stratum", substring("digest", 1, prefix_length + DIGITS_PER_PASS))
        .count()
    )
    rows = collect_at_most(
        counts_df, MAX_BUCKETS, "digest buckets; use fewer classes or folds"
    )
    buckets: Buckets = {}
    for stratum, bucket, size in sorted(rows, key=lambda row: row[1]):
        buckets.setdefault((stratum, bucket[:prefix_length]), []).append((bucket, size))
    return buckets


def _find_bucket_at_rank(
    buckets: Sequence[tuple[str, int]], rank: int
) -> tuple[str, int]:
    """Return the bucket containing the row at a 0-based rank, and the row's rank within it."""
    for bucket, size in buckets:
        if rank < size:
            return bucket, rank
        rank -= size
    return HEX_UPPER_BOUND, 0


def _find_hash_cutoffs(
    df: DataFrame,
    digest: Column,
    stratum: Column,
    get_target_ranks: Callable[[Mapping[Hashable, int]], list[tuple[Hashable, int]]],
) -> list[tuple[Hashable, str]]:
    """For each (stratum, rank), find a cutoff with exactly `rank` of the stratum's digests below it.

    `get_target_ranks` derives the ranks from the stratum sizes. Each pass narrows the search by a
    factor of 4,096, so a trillion rows take four passes.
    """
    digests_df = df.select(stratum.alias("stratum"), digest.alias("digest"))
    buckets = _count_buckets(digests_df, {""}, 0)
    sizes = {
        group: sum(size for _, size in bucket_counts)
        for (group, _), bucket_counts in buckets.items()
    }
    cutoffs = [
        (group, *_find_bucket_at_rank(buckets[group, ""], rank))
        for group, rank in get_target_ranks(sizes)
    ]
    for prefix_length in range(DIGITS_PER_PASS, DIGEST_LENGTH, DIGITS_PER_PASS):
        unresolved_prefixes = {prefix for _, prefix, rank in cutoffs if rank}
        if not unresolved_prefixes:
            break
        buckets = _count_buckets(digests_df, unresolved_prefixes, prefix_length)
        cutoffs = [
            (
                (group, *_find_bucket_at_rank(buckets[group, prefix], rank))
                if rank
                else (group, prefix, rank)
            )
            for group, prefix, rank in cutoffs
        ]
    return [(group, prefix) for group, prefix, _ in cutoffs]


def holdout_split(
    df: DataFrame, key: str, valid_share: float = 0.2, seed: int = 42
) -> Column:
    """Return a column that is 'valid' for ``ceil(n * valid_share)`` rows of `df`, else 'train'."""
    valid_fraction = Fraction(str(valid_share))
    digest = seeded_digest(key, seed)
    cutoffs = _find_hash_cutoffs(
        df,
        digest,
        lit("all"),
        lambda sizes: [
            (group, math.ceil(size * valid_fraction)) for group, size in sizes.items()
        ],
    )
    cutoff = cutoffs[0][1] if cutoffs else ""
    return when(digest < cutoff, "valid").otherwise("train")


def stratified_fold(
    df: DataFrame, key: str, label: str, num_folds: int = 2, seed: int = 7
) -> Column:
    """Return a column with the 0-based fold index of each row of `df`, stratified by `label`.

    Fold sizes differ by at most one, both within each class and overall. Use a different seed from
    the holdout split.
    """

    def get_fold_boundaries(
        sizes: Mapping[Hashable, int],
    ) -> list[tuple[Hashable, int]]:
        boundaries, offset = [], 0
        for group in sorted(sizes, key=repr):
            base_size, remainder = divmod(sizes[group], num_folds)
            # Assign remainder rows round-robin, continuing from where the previous class stopped.
            extra_rows = Counter((offset + i) % num_folds for i in range(remainder))
            boundaries += [
                (group, end)
                for end in accumulate(
                    base_size + extra_rows[f] for f in range(num_folds - 1)
                )
            ]
            offset += remainder
        return boundaries

    digest = seeded_digest(key, seed)
    fold = lit(0)
    for group, cutoff in _find_hash_cutoffs(
        df, digest, col(label), get_fold_boundaries
    ):
        fold += (col(label).eqNullSafe(group) & (digest >= cutoff)).cast("int")
    return fold
