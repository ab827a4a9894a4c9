"""Distributed connected components of an edge list, without collecting a component in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from riskloom.llm.frames import stored
from riskloom.operators.joins import attach
from riskloom.runtime import ScratchTable


def connected_components(edges_df: DataFrame) -> ScratchTable:
    """Return ``(id, root)`` for each non-root vertex, where root is its component's smallest id.

    `edges_df` has two columns of vertex ids; edges with a null endpoint are ignored. The algorithm
    alternates large-star and small-star steps (Kiveris et al., 2014), so the iteration count grows
    logarithmically with component size. Minima are partially aggregated before each shuffle, and
    the edges of a high-degree vertex can be split across tasks. The caller is responsible for
    dropping the returned table.
    """
    id_cols = edges_df.columns
    directed_df = edges_df.select(
        greatest(*id_cols).alias("id"), least(*id_cols).alias("root")
    )
    edge_table = stored(directed_df.filter("id > root").distinct())
    while not _has_converged(edge_table.rows):
        with edge_table as current_df:
            edge_table = stored(_small_star(_large_star(current_df)))
    return edge_table


def replace_with_root(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    """Replace each id in `column` with its root, leaving unmatched ids unchanged."""
    lookup_df = roots_df.select(col("id").alias(column), col("root").alias("_root"))
    joined_df = attach(df, lookup_df, column, hot_keys=True)
    return joined_df.withColumn(column, coalesce("_root", column)).drop("_root")


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("id").agg(F.min("root").alias("root"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    return replace_with_root(edges_df, "root", _min_neighbours(edges_df)).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    joined_df = attach(
        edges_df, _min_neighbours(edges_df), "id", suffix="_lowest", hot_keys=True
    )
    relinked_df = joined_df.selectExpr(
        "IF(root = root_lowest, id, root) AS id", "root_lowest AS root"
    )
    return relinked_df.distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every id has at most one root and no root has a root of its own."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, id, 1, 0, root, 0, 1) AS (id, roots, is_root)"
    )
    counts_df = endpoints_df.groupBy("id").agg(
        (F.sum("roots") + F.max("is_root")).alias("roles")
    )
    return counts_df.filter("roles > 1").isEmpty()
