"""Join aggregates to parent tables and check referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from riskloom.functions.sql_text import quote


def attach(
    left: DataFrame,
    right: DataFrame,
    key: str,
    suffix: str = "_right",
    hot_keys: bool = False,
) -> DataFrame:
    """Left-join a table that has one row per join key; unmatched left rows get nulls.

    Right column names that collide with left ones (case-insensitive) get `suffix`. Set `hot_keys`
    when a key may repeat on the left, so adaptive query execution can split skewed partitions.
    """
    left_columns = {name.lower() for name in left.columns}
    right_exprs = [
        f"{quote(name)} AS {quote(name + suffix if name.lower() in left_columns else name)}"
        for name in right.columns
        if name.lower() != key.lower()
    ]
    lookup_df = right.selectExpr(f"{quote(key)} AS _match", *right_exprs).filter(
        "_match IS NOT NULL"
    )
    # Spark splits a skewed partition only if both sides come directly from a shuffle. Null-safe
    # equality forces a separate shuffle for an aggregated right side and matches the same rows.
    comparison = "<=>" if hot_keys else "="
    return left.join(lookup_df, expr(f"{quote(key)} {comparison} _match"), "left").drop(
        "_match"
    )


def having_key(df: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Semi-join `df` to `others` on `key`, tolerating key skew on either side."""
    keys_df = (
        others.selectExpr(f"{quote(key)} AS _match")
        .filter("_match IS NOT NULL")
        .distinct()
    )
    return df.join(keys_df, expr(f"{quote(key)} <=> _match"), "left_semi")


def audit_join_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return a one-row referential integrity summary for a child and parent table on `key`.

    Both sides are counted in one aggregation rather than joined, so duplicate keys do not fan out.
    """
    keys_df = child.selectExpr(quote(key), "1L AS children", "0L AS parents").union(
        parent.selectExpr(quote(key), "0L", "1L")
    )
    counts = keys_df.groupBy(key).agg(
        F.sum("children").alias("children"), F.sum("parents").alias("parents")
    )
    return counts.selectExpr(
        "coalesce(sum(children), 0) AS child_rows",
        "coalesce(sum(IF(parents = 0, children, 0)), 0) AS orphan_rows",
        "count_if(parents = 0) AS orphan_keys",
        "count_if(parents > 0) AS parent_keys",
        "count_if(children = 0) AS childless_keys",
        "count_if(parents > 1) AS repeated_parent_keys",
        "coalesce(max(children), 0) AS max_rows_per_key",
    )
