"""Models imported from tables that read raw columns by name, without a preprocessor.

Column matching is exact and case-sensitive. A feature with no matching column of the required type
is treated as null.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from riskloom.functions import sql_text
from riskloom.functions.batches import Batches, dense_batches
from riskloom.functions.scalar import array_literal, sigmoid
from riskloom.models.importance import waterfall
from riskloom.models.trees import NODE_TYPES, TreeModel, Trees
from riskloom.operators.columns import melt, numeric_columns, text_columns
from riskloom.runtime import collect_at_most, ship_package

MAX_TERMS = 10_000
MAX_NODES = 2_000_000
# Margins this close to zero are treated as rounding error and do not count as positive.
MARGIN_TOLERANCE = 1e-9


def _numeric_feature_exprs(df: DataFrame, names: Sequence[str | None]) -> list[str]:
    numeric_cols = set(numeric_columns(df))
    return [
        sql_text.number(name) if name in numeric_cols else "double(NULL)"
        for name in names
    ]


def _with_predictions(margins_df: DataFrame, prediction_col: str) -> DataFrame:
    margin = col("margin")
    is_positive = (margin > MARGIN_TOLERANCE).cast("bigint")
    return margins_df.withColumns(
        {"probability": sigmoid(margin), prediction_col: is_positive}
    )


@dataclass(frozen=True)
class TermModel:
    """A linear model loaded from rows of ``term_id, feature, category, fill_value, weight``.

    A term with no feature has a constant input of 1. A term with a category is a 0/1 indicator of
    whether the string column equals that category. Any other term reads the numeric column,
    imputing missing values with ``fill_value``.
    """

    terms: Sequence[Row]
    intercept: float

    @classmethod
    def from_table(cls, terms_df: DataFrame) -> TermModel:
        rows = sorted(
            collect_at_most(terms_df, MAX_TERMS, "terms"), key=lambda term: term.term_id
        )
        intercept = math.fsum(term.weight for term in rows if term.feature is None)
        return cls([term for term in rows if term.feature is not None], intercept)

    def _inputs(self, df: DataFrame) -> list[str]:
        string_cols = set(text_columns(df))
        input_exprs = []
        for term, numeric_expr in zip(
            self.terms, _numeric_feature_exprs(df, [t.feature for t in self.terms])
        ):
            if term.category is None:
                input_exprs.append(
                    f"coalesce({numeric_expr}, {sql_text.literal(term.fill_value)})"
                )
            else:
                string_expr = (
                    sql_text.quote(term.feature)
                    if term.feature in string_cols
                    else "NULL"
                )
                input_exprs.append(
                    f"IF({string_expr} = {sql_text.literal(term.category)}, 1D, 0D)"
                )
        return input_exprs

    def _of_term(self, field: str, dtype: str) -> Column:
        """Return a column that looks up `field` for the term at ``position``."""
        values = array_literal([term[field] for term in self.terms], dtype)
        return values[col("position")].alias(field)

    def _background(self, df: DataFrame) -> tuple[list[float], float]:
        """Return each term's mean input over `df` and the margin at those means."""
        long_df = melt(df, [], "double", self._inputs(df))
        mean_by_position = dict(long_df.groupBy("position").avg("value").collect())
        means = [
            mean_by_position.get(position, 0.0) for position in range(len(self.terms))
        ]
        return means, self.intercept + math.fsum(
            t.weight * m for t, m in zip(self.terms, means)
        )

    def score(self, df: DataFrame, key: str, prediction_col: str) -> DataFrame:
        """Return the key, ``margin``, ``probability`` and a 0/1 `prediction_col` for each row."""
        exprs = [sql_text.literal(self.intercept)]
        for term, input_expr in zip(self.terms, self._inputs(df)):
            exprs.append(f"{sql_text.literal(term.weight)} * {input_expr}")
        # Sum pairwise to keep the expression tree shallow, even with many terms.
        while len(exprs) > 1:
            exprs = [
                f"({' + '.join(exprs[i : i + 2])})" for i in range(0, len(exprs), 2)
            ]
        return _with_predictions(
            df.selectExpr(sql_text.quote(key), f"{exprs[0]} AS margin"), prediction_col
        )

    def attribute(self, df: DataFrame, key: str) -> DataFrame:
        """Return the Shapley contribution per row and term, using `df` as the background data."""
        means, base_value = self._background(df)
        centered_value = col("value") - array_literal(means, "double")[col("position")]
        return melt(df, [key], "double", self._inputs(df)).select(
            key,
            self._of_term("term_id", "bigint"),
            col("value").alias("input_value"),
            (self._of_term("weight", "double") * centered_value).alias("contribution"),
            lit(base_value).alias("base_value"),
        )

    def reasons(self, df: DataFrame, key: str, top_n: int = 14) -> DataFrame:
        """Return each row's `waterfall` of the contributions defined by `attribute`."""
        means, base_value = self._background(df)
        contributions_sql = sql_text.array(
            f"{sql_text.literal(term.weight)} * ({input_expr} - {sql_text.literal(mean)})"
            for term, input_expr, mean in zip(self.terms, self._inputs(df), means)
        )
        contributions = expr(f"CAST({contributions_sql} AS array<double>)")
        return waterfall(df, [key], contributions, lit(base_value), top_n).select(
            key,
            "reason_rank",
            self._of_term("term_id", "bigint"),
            self._of_term("feature", "string"),
            self._of_term("category", "string"),
            "contribution",
            "running_margin",
        )


def _tree_from_slots(slots: dict[int, Row], feature_indices: dict[str, int]) -> Trees:
    """Build a tree from node rows keyed by slot.

    A missing child becomes a leaf with its parent's value, since traversal would stop there.
    """
    queue = [(1, slots[1].node_value)]
    nodes = []
    depth = 0
    for slot, parent_value in queue:
        node = slots.get(slot)
        depth = slot.bit_length() - 1
        if node is None or node.feature is None or node.threshold is None:
            value = parent_value if node is None else node.node_value
            nodes.append((0, math.inf, True, len(nodes), value))
        else:
            split = feature_indices[node.feature], node.threshold, node.missing_left
            nodes.append((*split, len(queue), node.node_value))
            queue += [(2 * slot, node.node_value), (2 * slot + 1, node.node_value)]
    columns = map(np.array, zip(*nodes), NODE_TYPES.values())
    return Trees(np.zeros(1, np.int64), depth, *columns)


@dataclass(frozen=True)
class NamedTrees:
    """Trees loaded from rows of ``tree_no, slot, feature, threshold, missing_left, node_value``.

    Slot 1 is the root, and slot s has children 2s and 2s + 1. Traversal stops at a node that lacks
    a feature, a threshold or the required child. Trees without a root are ignored.
    """

    model: TreeModel
    features: list[str]

    @classmethod
    def from_table(cls, nodes_df: DataFrame) -> NamedTrees:
        rows = collect_at_most(nodes_df, MAX_NODES, "tree nodes")
        feature_names = sorted({row.feature for row in rows} - {None})
        slots: dict[int, dict[int, Row]] = {}
        for row in rows:
            slots.setdefault(row.tree_no, {})[row.slot] = row
        feature_indices = {name: index for index, name in enumerate(feature_names)}
        trees = [
            _tree_from_slots(slots[i], feature_indices)
            for i in sorted(slots)
            if 1 in slots[i]
        ]
        return cls(TreeModel(Trees.join(trees)), feature_names)

    def inputs(self, df: DataFrame, key: str) -> DataFrame:
        """Select the key and assemble the model's input columns into a ``features`` array."""
        array_expr = sql_text.array(_numeric_feature_exprs(df, self.features))
        features_expr = f"CAST({array_expr} AS array<double>) AS features"
        return df.selectExpr(sql_text.quote(key), features_expr)

    def score(self, df: DataFrame, key: str, prediction_col: str) -> DataFrame:
        """Return the key, ``margin``, ``probability`` and a 0/1 `prediction_col` for each row.

        Also supports streaming DataFrames.
        """
        ship_package(df.sparkSession)
        broadcast_model = df.sparkSession.sparkContext.broadcast(self.model)

        def compute_margins(batches: Batches) -> Batches:
            for batch, x in dense_batches(batches):
                keys = batch.drop_columns("features")
                yield keys.append_column(
                    "margin", pa.array(broadcast_model.value.margin(x))
                )

        input_df = self.inputs(df, key)
        schema = StructType([input_df.schema[0]]).add("margin", "double")
        return _with_predictions(
            input_df.mapInArrow(compute_margins, schema), prediction_col
        )
