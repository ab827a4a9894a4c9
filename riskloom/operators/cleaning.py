"""Cleaning steps that are fitted on training data and then applied to any DataFrame.

Fitting runs a small, fixed number of Spark jobs regardless of column count and collects one row
per column. Applying the steps is a single projection with the fitted values as literals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, greatest, least, try_divide, when

from riskloom.functions.sql_text import literal, number, quote
from riskloom.operators.columns import require_columns, text_columns
from riskloom.operators.profile import category_counts, missing_counts
from riskloom.operators.quantiles import (
    column_statistics,
    nearest_quantile,
    nearest_rank,
    quartiles,
)
from riskloom.operators.ranking import top_n_per_group

# Quantiles for clipping training values, and the missing percentage above which to drop a column.
CLIP_QUANTILES = (0.025, 0.975)
MAX_MISSING_PCT = 65


@dataclass(frozen=True)
class Clip:
    """Clip values to a lower and upper bound, preserving nulls."""

    lower: float | None
    upper: float | None

    def sql(self, expr: str, nullable: bool = True) -> str:
        clipped = (
            f"least(greatest({expr}, {literal(self.lower)}), {literal(self.upper)})"
        )
        return f"IF({expr} IS NULL, NULL, {clipped})" if nullable else clipped


@dataclass(frozen=True)
class Fill:
    """Impute nulls with a constant."""

    value: float | str | None

    def sql(self, expr: str) -> str:
        return f"coalesce({expr}, {literal(self.value)})"


@dataclass(frozen=True)
class Scale:
    """Center and scale values."""

    center: float | None
    scale: float

    @classmethod
    def from_quartiles(
        cls, q1: float | None, median: float | None, q3: float | None
    ) -> Scale:
        """Build a scaler from the median and IQR; a zero IQR becomes 1 to preserve rare flags."""
        return cls(median, 1.0 if q1 == q3 else q3 - q1)

    def sql(self, expr: str) -> str:
        return f"({expr} - {literal(self.center)}) / {literal(self.scale)}"


Step = Clip | Fill | Scale


def apply_steps(
    df: DataFrame, steps: Mapping[str, Step], suffix: str = ""
) -> DataFrame:
    """Apply each column's step, replacing the column or appending a new one if `suffix` is set."""
    require_columns(df, steps, "the table")
    string_columns = {name.lower() for name in text_columns(df)}
    select_exprs = {name.lower(): quote(name) for name in df.columns}
    for name, step in steps.items():
        expr = quote(name) if name.lower() in string_columns else number(name)
        select_exprs[(name + suffix).lower()] = (
            f"{step.sql(expr)} AS {quote(name + suffix)}"
        )
    return df.selectExpr(*select_exprs.values())


def clipped_mean(quantiles: tuple[float, float]) -> Column:
    """Build an aggregate for the mean of a distribution winsorized at two nearest-rank quantiles.

    Clipping only affects ranks outside the bounds, so the bounds need not be computed first.
    """
    lower_rank, upper_rank = map(nearest_rank, quantiles)
    lower, upper = map(nearest_quantile, quantiles)
    first_rank = col("first_rank")
    count = col("value_count")
    unclipped_count = least(first_rank + col("copies"), upper_rank + 1) - greatest(
        first_rank, lower_rank
    )
    unclipped_sum = F.sum(when(unclipped_count > 0, col("mean") * unclipped_count))
    mean = try_divide(
        lower * lower_rank + unclipped_sum + upper * (count - 1 - upper_rank), count
    )
    # Clamp to the bounds so rounding error cannot shift the mean of a constant column.
    return least(greatest(mean, lower), upper)


def fit_clips(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: tuple[float, float] = CLIP_QUANTILES,
) -> dict[str, Clip]:
    """Fit winsorization bounds from two nearest-rank quantiles of each column."""
    lower, upper = map(nearest_quantile, quantiles)
    ranks = list(map(nearest_rank, quantiles))
    stats = column_statistics(df, columns, ranks, lower=lower, upper=upper)
    return {name: Clip(row.lower, row.upper) for name, row in stats.items()}


def fit_mean_fills(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: tuple[float, float] = CLIP_QUANTILES,
) -> dict[str, Fill]:
    """Fit winsorized mean imputation per numeric column; quantiles (0, 1) give the plain mean."""
    ranks = list(map(nearest_rank, quantiles))
    stats = column_statistics(df, columns, ranks, mean=clipped_mean(quantiles))
    return {name: Fill(row.mean) for name, row in stats.items()}


def fit_scales(df: DataFrame, columns: Sequence[str]) -> dict[str, Scale]:
    """Fit robust scaling from the interpolated median and IQR of each column."""
    stats = quartiles(df, columns)
    return {
        name: Scale.from_quartiles(row.q1, row.median, row.q3)
        for name, row in stats.items()
    }


def fit_mode_fills(df: DataFrame, columns: Sequence[str]) -> dict[str, Fill]:
    """Fit mode imputation per string column, ignoring nulls; ties use the smallest value."""
    counts = category_counts(df, columns).filter("category IS NOT NULL")
    modes_df = top_n_per_group(
        counts, ["position"], [desc("row_count"), asc("category")], 1
    )
    modes = {row.position: row.category for row in modes_df.collect()}
    return {name: Fill(modes.get(position)) for position, name in enumerate(columns)}


def is_sparse(
    missing_count: int, row_count: int, max_missing_pct: float = MAX_MISSING_PCT
) -> bool:
    """Return whether the missing percentage exceeds `max_missing_pct`, using exact arithmetic."""
    return 100 * missing_count > Fraction(str(max_missing_pct)) * row_count


def sparse_columns(
    df: DataFrame, max_missing_pct: float = MAX_MISSING_PCT
) -> list[str]:
    """Return the columns whose missing percentage exceeds `max_missing_pct`, in schema order."""
    counts = sorted(missing_counts(df).collect(), key=lambda row: row.position)
    return [
        name
        for name, row in zip(df.columns, counts)
        if is_sparse(row.missing_count, row.row_count, max_missing_pct)
    ]
