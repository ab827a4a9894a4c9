"""A fitted preprocessor that cleans and encodes a DataFrame into a feature matrix.

Each matrix row is a sparse vector, ``features: struct<size, indices, values>``. Numeric columns come
first, in schema order, followed by the one-hot indicators of each string column. Every retained
column stores exactly one entry, so row size does not depend on cardinality.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass, replace
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, array_position, col, concat_ws, expr, lit, when

from riskloom.functions import sql_text
from riskloom.functions.scalar import array_literal
from riskloom.operators.cleaning import (
    CLIP_QUANTILES,
    MAX_MISSING_PCT,
    Clip,
    Fill,
    Scale,
    clipped_mean,
    is_sparse,
)
from riskloom.operators.columns import (
    with_column_names,
    numeric_columns,
    require_columns,
    text_columns,
)
from riskloom.operators.encoding import (
    LEVELS_SCHEMA,
    MAX_INLINE_LEVELS,
    Levels,
    Vocabulary,
)
from riskloom.operators.quantiles import (
    column_statistics,
    nearest_quantile,
    nearest_rank,
    value_at_rank,
)
from riskloom.runtime import checkpoint, run_in_parallel
from riskloom.sources import files
from riskloom.sources.tables import local_table, replace_table

QUARTILE_NUMBERS = (1, 2, 3)


@dataclass(frozen=True)
class NumericFeature:
    """Fitted clipping, imputation and scaling parameters for one numeric column."""

    column: str
    lower_bound: float
    upper_bound: float
    fill_value: float
    center: float
    scale: float

    def sql(self, clip: bool) -> str:
        # The fill value lies within the clip bounds, so it is safe to impute before clipping.
        value = Fill(self.fill_value).sql(sql_text.number(self.column))
        if clip:
            value = Clip(self.lower_bound, self.upper_bound).sql(value, nullable=False)
        return Scale(self.center, self.scale).sql(value)


def _numeric_statistics(
    train_df: DataFrame, columns: Sequence[str], quantiles: tuple[float, float]
) -> dict[str, Row]:
    """Compute the inputs to `_fit_numeric_feature` from one distribution of the raw columns."""
    ranks = list(map(nearest_rank, quantiles))
    quartile_candidates = []
    for quartile in QUARTILE_NUMBERS:
        lower_rank = f"(value_count + null_count - 1) * {quartile} DIV 4"
        ranks += [expr(lower_rank), expr(f"{lower_rank} - null_count")]
        for rank in (lower_rank, f"{lower_rank} + 1"):
            unshifted = when(expr(f"{rank} < value_count"), value_at_rank(expr(rank)))
            quartile_candidates.append(
                array(value_at_rank(expr(f"{rank} - null_count")), unshifted)
            )
    return column_statistics(
        train_df,
        columns,
        ranks,
        lower=nearest_quantile(quantiles[0]),
        upper=nearest_quantile(quantiles[1]),
        fill=clipped_mean(quantiles),
        around_quartiles=array(*quartile_candidates),
    )


def _fit_numeric_feature(column: str, stats: Row) -> NumericFeature:
    """Fit a feature, deriving the quartiles of the clipped, imputed column without another sort.

    Imputation inserts ``null_count`` copies of the fill value into the sorted column. The value at
    a rank is therefore the raw value at that rank if it is below the fill value, else the raw value
    shifted there by the inserted copies if it is above the fill value, else the fill value itself.
    """

    def resolve_cleaned_value(shifted: float | None, unshifted: float | None) -> float:
        if unshifted is not None and unshifted < stats.fill:
            return max(unshifted, stats.lower)
        if shifted is not None and shifted > stats.fill:
            return min(shifted, stats.upper)
        return stats.fill

    values = [
        resolve_cleaned_value(*candidates) for candidates in stats.around_quartiles
    ]
    last_rank = stats.value_count + stats.null_count - 1
    quartiles = [
        lower + (upper - lower) * (last_rank * quartile % 4 / 4)
        for quartile, lower, upper in zip(QUARTILE_NUMBERS, values[::2], values[1::2])
    ]
    scale = Scale.from_quartiles(*quartiles)
    return NumericFeature(
        column, stats.lower, stats.upper, stats.fill, scale.center, scale.scale
    )


@dataclass(frozen=True)
class Preprocessor:
    """Drops sparse columns, imputes nulls, scales numeric columns and one-hot encodes strings.

    With `null_levels`, nulls in string columns are not imputed. If a column had nulls in training,
    null becomes its last level, and that level's indicator takes the name of the column.
    """

    numeric: list[NumericFeature]
    vocabulary: Vocabulary
    null_levels: bool = False

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        exclude: Sequence[str] = (),
        max_missing_pct: float = MAX_MISSING_PCT,
        quantiles: tuple[float, float] = CLIP_QUANTILES,
        max_inline_levels: int = MAX_INLINE_LEVELS,
        null_levels: bool = False,
    ) -> Preprocessor:
        """Fit on the numeric and string columns of `train_df`. Pass keys and labels in `exclude`."""
        numeric_stats, vocabulary, row_count = run_in_parallel(
            train_df.sparkSession,
            lambda: _numeric_statistics(
                train_df, numeric_columns(train_df, exclude), quantiles
            ),
            lambda: Vocabulary.fit(
                train_df, text_columns(train_df, exclude), max_inline_levels
            ),
            train_df.count,
        )

        def should_keep_column(null_count: int) -> bool:
            return null_count < row_count and not is_sparse(
                null_count, row_count, max_missing_pct
            )

        numeric_features = [
            _fit_numeric_feature(column, stats)
            for column, stats in numeric_stats.items()
            if should_keep_column(stats.null_count)
        ]
        text_levels = [
            levels
            for levels in vocabulary.columns
            if should_keep_column(levels.null_count)
        ]
        return cls(
            numeric_features, replace(vocabulary, columns=text_levels), null_levels
        )

    def _has_null_level(self, levels: Levels) -> bool:
        return self.null_levels and levels.null_count > 0

    @property
    def columns(self) -> list[str]:
        """The retained source columns, in feature order."""
        return [feature.column for feature in self.numeric] + self.vocabulary.names

    @property
    def spans(self) -> dict[str, range]:
        """The range of feature indices for each source column."""
        sizes = [1] * len(self.numeric)
        sizes += [
            levels.count + self._has_null_level(levels)
            for levels in self.vocabulary.columns
        ]
        return {
            name: range(end - size, end)
            for name, size, end in zip(self.columns, sizes, accumulate(sizes))
        }

    @property
    def width(self) -> int:
        return sum(map(len, self.spans.values()))

    def transform(
        self, df: DataFrame, passthrough_columns: Sequence[str], clip: bool = False
    ) -> DataFrame:
        """Return `passthrough_columns` and ``features``. Only training rows should be clipped.

        An unseen level is encoded as a 0 in the first indicator of its column.
        """
        require_columns(df, self.columns, "the table to encode")
        passthrough_exprs = [sql_text.quote(name) for name in passthrough_columns]
        numeric_sql = sql_text.array(feature.sql(clip) for feature in self.numeric)
        text_exprs = [
            f"{fill.sql(f'string({name})')} AS {name}"
            for levels in self.vocabulary.columns
            for fill in [Fill(None if self.null_levels else levels.commonest)]
            for name in [sql_text.quote(levels.column)]
        ]
        cleaned_df = df.selectExpr(
            *passthrough_exprs, f"{numeric_sql} AS _numbers", *text_exprs
        )

        spans = self.spans
        indices = list(map(str, range(len(self.numeric))))
        indicator_exprs = []
        for name, levels in zip(self.vocabulary.names, self.vocabulary.columns):
            level = sql_text.quote(f"{name}:level")
            if self._has_null_level(levels):
                level = f"IF({sql_text.quote(name)} IS NULL, {levels.count}, {level})"
            indices.append(f"{spans[name].start} + coalesce({level}, 0)")
            indicator_exprs.append(f"IF({level} IS NULL, 0D, 1D)")
        features_sql = (
            f"named_struct('size', {self.width},"
            f" 'indices', CAST({sql_text.array(indices)} AS array<int>),"
            f" 'values', CAST(concat(_numbers, {sql_text.array(indicator_exprs)}) AS array<double>))"
        )
        return self.vocabulary.index(cleaned_df, ":level").selectExpr(
            *passthrough_exprs, f"{features_sql} AS features"
        )

    def cells(self, matrix_df: DataFrame) -> DataFrame:
        """Explode each vector to one row per source column; unseen levels get a null ``feature_index``."""
        passthrough_exprs = [
            sql_text.quote(name) for name in matrix_df.columns if name != "features"
        ]
        entries_df = matrix_df.selectExpr(
            *passthrough_exprs,
            "posexplode(arrays_zip(features.indices, features.values)) AS (position, entry)",
        )
        is_unseen = f"position >= {len(self.numeric)} AND entry.values = 0"
        cells_df = entries_df.selectExpr(
            *passthrough_exprs,
            "position",
            f"IF({is_unseen}, NULL, entry.indices) AS feature_index",
            "entry.values AS value",
        )
        return with_column_names(cells_df, self.columns)

    def catalog(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature, with its name and fitted parameters."""
        base_schema = "feature_index int, feature_name string, column_name string"
        stat_columns = ("lower_bound", "upper_bound", "fill_value", "center", "scale")
        numeric_df = local_table(
            spark,
            [
                (i, feature.column, *astuple(feature))
                for i, feature in enumerate(self.numeric)
            ],
            ", ".join([base_schema, *(f"{name} double" for name in stat_columns)]),
        )
        spans = self.spans
        text_levels = self.vocabulary.columns
        text_names = array_literal(self.vocabulary.names, "string")
        position = array_position(text_names, col("column_name")) - 1
        first_index = array_literal(
            [spans[levels.column].start for levels in text_levels], "int"
        )[position]
        mode = array_literal([levels.commonest for levels in text_levels], "string")[
            position
        ]
        null_rows = [
            (levels.column, levels.count, None)
            for levels in text_levels
            if self._has_null_level(levels)
        ]
        levels_df = self.vocabulary.table(spark).unionByName(
            local_table(spark, null_rows, LEVELS_SCHEMA)
        )
        indicators_df = levels_df.select(
            (first_index + col("level_index")).alias("feature_index"),
            concat_ws("_", "column_name", "category").alias("feature_name"),
            "column_name",
            "category",
            ((col("category") == mode) & lit(not self.null_levels)).alias("is_fill"),
        )
        return indicators_df.unionByName(numeric_df, allowMissingColumns=True)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the preprocessor to a directory, overwriting any previous version."""
        if self.vocabulary.joined_levels is not None:
            # Checkpoint first: the levels may have been read from the table being overwritten.
            replace_table(checkpoint(self.vocabulary.joined_levels), f"{path}/levels")
        metadata = {
            "numeric": [asdict(feature) for feature in self.numeric],
            "text": [asdict(levels) for levels in self.vocabulary.columns],
            "null_levels": self.null_levels,
        }
        files.write_text(spark, f"{path}/columns.json", json.dumps(metadata, indent=1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preprocessor:
        metadata = json.loads(files.read_text(spark, f"{path}/columns.json"))
        text_levels = [Levels(**levels) for levels in metadata["text"]]
        has_levels_table = any(levels.inline is None for levels in text_levels)
        return cls(
            [NumericFeature(**feature) for feature in metadata["numeric"]],
            Vocabulary(
                text_levels,
                spark.read.parquet(f"{path}/levels") if has_levels_table else None,
            ),
            metadata.get("null_levels", False),
        )
