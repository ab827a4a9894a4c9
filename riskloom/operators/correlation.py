"""Pearson correlations for all column pairs, using pairwise-complete observations.

Rows are never exploded into pairs. Each task computes the moments for all pairs with a few matrix
products and emits one row per pair. Moments are centered and merged around their means (Chan, Golub
and LeVeque, 1979), so a large constant offset in a column causes no loss of precision.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from riskloom.functions import sql_text
from riskloom.functions.batches import Batches, dense_batches
from riskloom.functions.scalar import array_literal
from riskloom.runtime import ship_package

PER_COLUMN_STATS = ("mean", "squares", "low", "high")
PARTIAL_MOMENTS_SCHEMA = "a long, b long, rows double, products double, " + ", ".join(
    f"{name}_{side} double" for name in PER_COLUMN_STATS for side in "ab"
)


class _Moments(NamedTuple):
    """Pairwise moment matrices; ``[a, b]`` describes column a over rows where b is also non-null."""

    rows: np.ndarray
    products: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray) -> _Moments:
        not_null = ~np.isnan(x)
        weights = not_null.astype(float)
        center = np.sort(x, axis=0)[not_null.sum(axis=0) // 2, np.arange(x.shape[1])]
        center = np.nan_to_num(center)
        shifted = np.where(not_null, x - center, 0.0)
        counts = weights.T @ weights
        mean = shifted.T @ weights / np.maximum(counts, 1)
        mins = np.empty_like(counts)
        maxs = np.empty_like(counts)
        for column, row_mask in enumerate(not_null.T):
            valid_rows = x[row_mask]
            mins[:, column] = np.fmin.reduce(valid_rows, initial=np.inf)
            maxs[:, column] = np.fmax.reduce(valid_rows, initial=-np.inf)
        products = shifted.T @ shifted - counts * mean * mean.T
        squares = (shifted**2).T @ weights - counts * mean**2
        return cls(counts, products, mean + center[:, None], squares, mins, maxs)

    def merge(self, other: _Moments) -> _Moments:
        counts = self.rows + other.rows
        delta = other.mean - self.mean
        weight = other.rows / np.maximum(counts, 1)
        return _Moments(
            counts,
            self.products + other.products + self.rows * weight * delta * delta.T,
            self.mean + weight * delta,
            self.squares + other.squares + self.rows * weight * delta**2,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )


def _partial_moments(batches: Batches) -> Batches:
    batch_moments = (_Moments.of(x) for _, x in dense_batches(batches))
    if first := next(batch_moments, None):
        moments = reduce(_Moments.merge, batch_moments, first)
        a, b = np.triu_indices(len(moments.rows), 1)
        stats = [
            getattr(moments, name)[pair]
            for name in PER_COLUMN_STATS
            for pair in ((a, b), (b, a))
        ]
        names = [field.split()[0] for field in PARTIAL_MOMENTS_SCHEMA.split(", ")]
        yield pa.record_batch(
            [a, b, moments.rows[a, b], moments.products[a, b], *stats], names
        )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_a``, ``column_b``, ``pair_count`` and ``correlation`` for each column pair.

    ``column_a`` is the name that sorts first. The correlation is null if either column has fewer
    than two distinct values in the rows where both are non-null.
    """
    spark, names = df.sparkSession, sorted(columns)
    ship_package(spark)
    features_expr = f"CAST({sql_text.array(map(sql_text.number, names))} AS array<double>) AS features"
    all_pairs_df = spark.range(1, max(len(names), 1), numPartitions=1).selectExpr(
        "explode(sequence(0L, id - 1)) AS a", "id AS b", "0D AS rows"
    )
    partials_df = df.selectExpr(features_expr).mapInArrow(
        _partial_moments, PARTIAL_MOMENTS_SCHEMA
    )

    def mean_delta_sql(side: str) -> str:
        pair_window = "OVER (PARTITION BY a, b)"
        global_mean = f"try_divide(sum(rows * mean_{side}) {pair_window}, sum(rows) {pair_window})"
        return f"mean_{side} - {global_mean} AS gap_{side}"

    denominator = " * ".join(
        f"sqrt(sum(squares_{s} + rows * gap_{s} * gap_{s}))" for s in "ab"
    )
    both_vary = " AND ".join(f"min(low_{side}) < max(high_{side})" for side in "ab")
    coefficient = f"try_divide(sum(products + rows * gap_a * gap_b), {denominator})"
    name_array = array_literal(names, "string")
    return (
        partials_df.unionByName(all_pairs_df, allowMissingColumns=True)
        .selectExpr("*", mean_delta_sql("a"), mean_delta_sql("b"))
        .groupBy("a", "b")
        .agg(
            expr("bigint(sum(rows)) AS pair_count"),
            expr(
                f"IF({both_vary}, least(greatest({coefficient}, -1), 1), NULL) AS correlation"
            ),
        )
        .select(
            *(name_array[col(s)].alias(f"column_{s}") for s in "ab"),
            "pair_count",
            "correlation",
        )
    )
