"""Aggregate child rows to one row per parent key.

Every measure supports partial aggregation, so Spark combines a hot key's rows before the shuffle.
A mode first counts rows per key and value, then selects each key's most frequent value; no
aggregation buffer ever holds all the values of a key.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.functions.sql_text import quote


@dataclass(frozen=True)
class Aggregate:
    """A SQL `formula` over the SQL expressions in `parts`, each aggregated with `combine`."""

    name: str
    parts: tuple[str, ...]
    formula: str = "coalesce({0}, 0)"
    combine: str = "sum"

    def sql(self, parts: Iterable[str]) -> str:
        return self.formula.format(*[f"{self.combine}({part})" for part in parts])


@dataclass(frozen=True)
class Mode:
    """The most frequent value of a column, including null. Ties sort ascending, nulls last."""

    name: str
    column: str

    @property
    def votes(self) -> str:
        """The name of the column that holds the mode's frequency."""
        return f"{self.name}_votes"


Measure = Aggregate | Mode


def count(name: str) -> Aggregate:
    return Aggregate(name, ("1L",))


def count_if(name: str, condition: str) -> Aggregate:
    """Count the rows where a SQL condition is true, treating null as false."""
    return Aggregate(name, (f"IF({condition}, 1L, 0L)",))


def total(name: str, column: str) -> Aggregate:
    """Sum a column; the result is 0 if all values are null."""
    return Aggregate(name, (quote(column),))


def mean(name: str, column: str) -> Aggregate:
    """Average a column; the result is null if all values are null."""
    parts = (quote(column), f"IF({quote(column)} IS NULL, 0L, 1L)")
    return Aggregate(name, parts, "try_divide({0}, {1})")


def maximum(name: str, expression: str) -> Aggregate:
    """Take the maximum of a SQL expression."""
    return Aggregate(name, (expression,), "{0}", "max")


def mode_sort_key(value: str, frequency: str) -> str:
    """Return SQL for a struct sort key whose minimum identifies the mode."""
    return f"named_struct('behind', -{frequency}, 'missing', {value} IS NULL, 'value', {value})"


def _part_columns(index: int, measure: Aggregate) -> list[str]:
    return [f"_part_{index}_{part_index}" for part_index in range(len(measure.parts))]


def _part_merge_exprs(measures: Sequence[Measure]) -> dict[str, str]:
    return {
        part: f"{measure.combine}({part})"
        for index, measure in enumerate(measures)
        if isinstance(measure, Aggregate)
        for part in _part_columns(index, measure)
    }


def partial_aggregate(
    df: DataFrame, key: str, measures: Sequence[Measure], sums_apart: bool = False
) -> DataFrame:
    """Compute the first rollup stage: row counts and sums per key and value of each mode column.

    This is a single aggregation, so it also supports streaming. For streams, `sums_apart` puts the
    sums in a separate row per key, which is complete regardless of which mode values were updated.
    """
    mode_columns, part_columns = {}, {}
    for index, measure in enumerate(measures):
        if isinstance(measure, Mode):
            mode_columns[f"_value_{index}"] = quote(measure.column)
        else:
            part_columns.update(zip(_part_columns(index, measure), measure.parts))
    input_exprs = [
        f"{sql} AS {name}" for name, sql in (mode_columns | part_columns).items()
    ]
    projected_df = df.selectExpr(quote(key), *input_exprs)

    grouping_sets = [[key, column] for column in mode_columns]
    if sums_apart or not grouping_sets:
        grouping_sets.insert(0, [key])
    first_set_conditions = [
        f"grouping({column}) = {int(column not in grouping_sets[0])}"
        for column in mode_columns
    ]
    return projected_df.groupingSets(grouping_sets, key, *mode_columns).agg(
        expr("count(*) AS _votes"),
        expr(f"{' AND '.join(first_set_conditions) or 'true'} AS _has_sums"),
        *[
            expr(f"grouping({column}) = 0 AS {column}_counted")
            for column in mode_columns
        ],
        *[expr(sql).alias(part) for part, sql in _part_merge_exprs(measures).items()],
    )


def partial_merge_exprs(measures: Sequence[Measure]) -> dict[str, str]:
    """Return the SQL that merges each partial aggregate column; all others are grouping keys."""
    return {"_votes": "sum(_votes)", **_part_merge_exprs(measures)}


def final_aggregate(
    partial_df: DataFrame,
    key: str,
    measures: Sequence[Measure],
    keep_votes: bool = False,
) -> DataFrame:
    """Compute the second rollup stage: merge partial aggregates into one row per key."""
    agg_exprs, frequency_exprs = {}, {}
    for index, measure in enumerate(measures):
        if isinstance(measure, Mode):
            column = f"_value_{index}"
            mode_sql = (
                f"min(IF({column}_counted, {mode_sort_key(column, '_votes')}, NULL))"
            )
            agg_exprs[measure.name] = f"{mode_sql}.value"
            frequency_exprs[measure.votes] = f"-{mode_sql}.behind"
        else:
            parts = [
                f"IF(_has_sums, {part}, NULL)" for part in _part_columns(index, measure)
            ]
            agg_exprs[measure.name] = measure.sql(parts)
    if keep_votes:
        agg_exprs |= frequency_exprs
    return partial_df.groupBy(key).agg(
        *[expr(f"{sql} AS {quote(name)}") for name, sql in agg_exprs.items()]
    )


def rollup(df: DataFrame, key: str, measures: Sequence[Measure]) -> DataFrame:
    """Aggregate to one row per `key`, with one column per measure in the given order."""
    if any(isinstance(measure, Mode) for measure in measures):
        return final_aggregate(partial_aggregate(df, key, measures), key, measures)
    agg_exprs = [
        expr(measure.sql(measure.parts)).alias(measure.name) for measure in measures
    ]
    return df.groupBy(key).agg(*agg_exprs)
