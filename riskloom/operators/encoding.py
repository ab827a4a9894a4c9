"""Categorical encoding: vocabulary fitting, string indexing and one-hot encoding.

Levels of low-cardinality columns are inlined in the query plan as literals. High-cardinality
columns are joined to a lookup table instead, so there is no limit on vocabulary size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_and,
    col,
    desc,
    expr,
    inline_outer,
    lit,
    struct,
)

from riskloom.functions import sql_text
from riskloom.functions.scalar import array_literal, percent
from riskloom.operators.columns import with_column_names, melt_text
from riskloom.operators.joins import attach
from riskloom.operators.profile import category_counts
from riskloom.operators.ranking import rank_rows, top_n_per_group
from riskloom.runtime import checkpoint
from riskloom.sources.tables import local_table

MAX_INLINE_LEVELS = 256
LEVELS_SCHEMA = "column_name string, level_index int, category string"


@dataclass(frozen=True)
class Levels:
    """Fitted statistics for a string column. `inline` lists its levels if cardinality is low."""

    column: str
    count: int
    commonest: str | None
    null_count: int
    inline: list[str] | None


def _levels_from_top_values(
    column: str, top_rows: Sequence[Row], max_inline: int
) -> Levels:
    """Build `Levels` from a column's most frequent values; `count` may be a lower bound."""
    values = [row.category for row in top_rows if row.category is not None]
    return Levels(
        column,
        count=len(values),
        commonest=values[0] if values else None,
        null_count=sum(row.row_count for row in top_rows if row.category is None),
        inline=sorted(values) if len(values) <= max_inline else None,
    )


@dataclass(frozen=True)
class Vocabulary:
    """The non-null levels of string columns, indexed from 0 per column in code point order."""

    columns: list[Levels]
    joined_levels: DataFrame | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], max_inline: int = MAX_INLINE_LEVELS
    ) -> Vocabulary:
        order = [col("category").isNotNull(), desc("row_count"), asc("category")]
        top_rows = top_n_per_group(
            category_counts(df, columns), ["position"], order, max_inline + 2
        ).collect()
        top_rows.sort(key=lambda row: (row.position, row.rank))
        by_position = {
            position: list(rows)
            for position, rows in groupby(top_rows, lambda row: row.position)
        }
        fitted = [
            _levels_from_top_values(name, by_position.get(i, []), max_inline)
            for i, name in enumerate(columns)
        ]

        high_cardinality_cols = [
            levels.column for levels in fitted if levels.inline is None
        ]
        if not high_cardinality_cols:
            return cls(fitted)
        distinct_df = (
            category_counts(df, high_cardinality_cols)
            .filter("category IS NOT NULL")
            .drop("row_count")
        )
        ranked_df = rank_rows(distinct_df, ["position"], [asc("category")])
        indexed_df = ranked_df.selectExpr(
            "position", "int(rank - 1) AS level_index", "category"
        )
        joined_levels = checkpoint(with_column_names(indexed_df, high_cardinality_cols))
        counts = dict(joined_levels.groupBy("column_name").count().collect())
        return cls(
            [
                replace(levels, count=counts.get(levels.column, levels.count))
                for levels in fitted
            ],
            joined_levels,
        )

    @property
    def names(self) -> list[str]:
        return [levels.column for levels in self.columns]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return all levels as ``column_name``, ``level_index`` and ``category``."""
        rows = [
            (levels.column, index, category)
            for levels in self.columns
            for index, category in enumerate(levels.inline or [])
        ]
        inline_df = local_table(spark, rows, LEVELS_SCHEMA)
        if self.joined_levels is None:
            return inline_df
        return inline_df.unionByName(
            self.joined_levels.filter(col("column_name").isin(self.names))
        )

    def index(self, df: DataFrame, suffix: str) -> DataFrame:
        """Add ``<column><suffix>`` with the level index, or null for null and unseen values."""
        index_exprs = []
        for levels in self.columns:
            name = sql_text.quote(levels.column)
            output = sql_text.quote(levels.column + suffix)
            if levels.inline is None:
                levels_df = self.joined_levels.filter(
                    col("column_name") == levels.column
                )
                lookup_df = levels_df.selectExpr(
                    f"category AS {name}", f"level_index AS {output}"
                )
                df = attach(df, lookup_df, levels.column, hot_keys=True)
            else:
                level_array = sql_text.array(map(sql_text.literal, levels.inline))
                index_exprs.append(
                    f"int(nullif(array_position({level_array}, {name}), 0) - 1) AS {output}"
                )
        return df.selectExpr("*", *index_exprs)

    def indicators(self, df: DataFrame, key: str) -> DataFrame:
        """One-hot encode in long format, with a 0/1 ``indicator`` per input row, column and level.

        Null and unseen values encode as all zeros. Levels are joined in pages of bounded size, one
        page per joined row, so a high-cardinality column is distributed across tasks.
        """
        page_expr = f"struct(column_name, int(level_index DIV {MAX_INLINE_LEVELS}) AS number) AS page"
        pages_df = (
            self.table(df.sparkSession)
            .groupBy(expr(page_expr))
            .agg(expr("collect_list(struct(level_index, category)) AS levels"))
        )
        page_counts = [-(-levels.count // MAX_INLINE_LEVELS) for levels in self.columns]
        long_df = (
            melt_text(df, self.names, [key])
            .withColumn("pages", array_literal(page_counts, "int")[col("position")])
            .filter("pages > 0")
            .withColumn("number", expr("explode(sequence(0, pages - 1))"))
        )
        keyed_df = with_column_names(long_df, self.names).select(
            key, "value", struct("column_name", "number").alias("page")
        )
        return (
            attach(keyed_df, pages_df, "page", hot_keys=True)
            .select(key, "page.column_name", inline_outer("levels"), "value")
            .selectExpr("* EXCEPT (value)", "int(value <=> category) AS indicator")
        )


def unseen_categories(
    train_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each column's categories that are in `new_df` but not `train_df`, with row counts."""
    new_long_df = melt_text(new_df, columns).withColumn("is_new", lit(True))
    train_long_df = melt_text(train_df, columns).withColumn("is_new", lit(False))
    unseen_df = (
        new_long_df.union(train_long_df)
        .filter("value IS NOT NULL")
        .groupBy("position", col("value").alias("category"))
        .agg(F.count("*").alias("row_count"), bool_and("is_new").alias("only_new"))
        .filter("only_new")
        .drop("only_new")
        .withColumn("pct", percent(col("row_count"), lit(new_df.count())))
    )
    return with_column_names(unseen_df, columns)
