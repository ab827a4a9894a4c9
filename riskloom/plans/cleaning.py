"""Run each preprocessing step in isolation so its effect on individual values can be inspected.

Statistics are always fitted on the training set; the test set never influences them.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql_text import quote
from riskloom.operators import cleaning, encoding
from riskloom.operators.columns import (
    column_roles,
    melt,
    with_column_names,
    melt_numeric,
    union_with_source,
    text_columns,
)
from riskloom.operators.distributions import tail_bounds
from riskloom.operators.labels import with_class_weights
from riskloom.operators.preprocessor import Preprocessor
from riskloom.operators.profile import missing_counts
from riskloom.operators.splits import holdout_split, stratified_fold
from riskloom.plans.families import POSITIVE_CLASS_WEIGHT
from riskloom.plans.layout import (
    APPLICANT_KEY,
    LABEL,
    Outputs,
    read_labelled_applications,
    read_new_applications,
    numeric_feature_columns,
)
from riskloom.runtime import run_in_parallel
from riskloom.sources.tables import local_table, replace_table


def _union_with_test(train: DataFrame, data_dir: str) -> DataFrame:
    return union_with_source(
        {"train": train, "test": read_new_applications(train.sparkSession, data_dir)},
        "split",
    )


def _compare_cells_before_after(
    df: DataFrame, keep: list[str], steps: Mapping[str, cleaning.Step], dtype: str
) -> DataFrame:
    """Apply `steps` and unpivot their columns to `keep`, ``column_name``, ``before``, ``after``."""
    transformed = cleaning.apply_steps(df, steps, suffix=":after")
    pair_exprs = [
        f"named_struct('before', {dtype}({quote(name)}), 'after', {quote(name + ':after')})"
        for name in steps
    ]
    cells = melt(
        transformed, keep, f"struct<before: {dtype}, after: {dtype}>", pair_exprs
    )
    return with_column_names(cells.select(*keep, "position", "value.*"), list(steps))


def drop_sparse_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the train and test tables, dropping columns that are over 65% null in training.

    Features and labels are written separately. Returns each column's role, its null percentage
    and whether it was dropped.
    """
    outputs = Outputs.at(spark, out_dir)
    train = read_labelled_applications(spark, data_dir)
    test = read_new_applications(spark, data_dir)
    null_stats = sorted(missing_counts(train).collect(), key=lambda row: row.position)
    column_report = [
        (
            name,
            role,
            row.missing_pct,
            cleaning.is_sparse(row.missing_count, row.row_count),
        )
        for (name, role), row in zip(
            column_roles(train, APPLICANT_KEY, LABEL).items(), null_stats
        )
    ]
    sparse_columns = [name for name, *_, is_sparse in column_report if is_sparse]
    run_in_parallel(
        spark,
        partial(
            replace_table,
            train.drop(LABEL, *sparse_columns),
            outputs / "features/train",
        ),
        partial(replace_table, test.drop(*sparse_columns), outputs / "features/test"),
        partial(replace_table, train.select(APPLICANT_KEY, LABEL), outputs / "labels"),
    )
    return local_table(
        spark,
        column_report,
        "column_name string, role string, missing_pct double, dropped boolean",
    )


def quantile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric feature's 2.5% and 97.5% clipping bounds and out-of-bounds counts."""
    train = read_labelled_applications(spark, data_dir, spread=True)
    return tail_bounds(train, numeric_feature_columns(train), *cleaning.CLIP_QUANTILES)


def winsorize_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winsorize numeric training values to limit outliers without dropping rows."""
    train = read_labelled_applications(spark, data_dir, spread=True)
    clip_steps = cleaning.fit_clips(train, numeric_feature_columns(train))
    return _compare_cells_before_after(
        train, [APPLICANT_KEY], clip_steps, "double"
    ).selectExpr(
        APPLICANT_KEY,
        "column_name",
        "after AS value",
        "coalesce(before != after, false) AS clipped",
    )


def impute_numeric_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric nulls in the train and test sets with the winsorized training mean."""
    train = read_labelled_applications(spark, data_dir, spread=True)
    impute_steps = cleaning.fit_mean_fills(train, numeric_feature_columns(train))
    cells = _compare_cells_before_after(
        _union_with_test(train, data_dir),
        ["split", APPLICANT_KEY],
        impute_steps,
        "double",
    )
    return cells.selectExpr(
        "split",
        APPLICANT_KEY,
        "column_name",
        "after AS value",
        "before IS NULL AS was_missing",
    )


def impute_category_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute categorical nulls in the train and test sets with the training mode."""
    train = read_labelled_applications(spark, data_dir)
    impute_steps = cleaning.fit_mode_fills(train, text_columns(train))
    cells = _compare_cells_before_after(
        _union_with_test(train, data_dir),
        ["split", APPLICANT_KEY],
        impute_steps,
        "string",
    )
    return cells.selectExpr(
        "split",
        APPLICANT_KEY,
        "column_name",
        "after AS category",
        "before IS NULL AS was_missing",
    )


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale numeric train and test values using the training median and interquartile range."""
    train = read_labelled_applications(spark, data_dir, spread=True)
    columns = numeric_feature_columns(train)
    scaled = cleaning.apply_steps(
        _union_with_test(train, data_dir), cleaning.fit_scales(train, columns)
    )
    return with_column_names(
        melt_numeric(scaled, columns, ["split", APPLICANT_KEY]), columns
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the test set's categorical columns using the training vocabulary."""
    train = read_labelled_applications(spark, data_dir)
    vocabulary = encoding.Vocabulary.fit(train, text_columns(train))
    return vocabulary.indicators(
        read_new_applications(spark, data_dir, spread=True), APPLICANT_KEY
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test set categories not seen in training, which would be encoded as all zeros."""
    train = read_labelled_applications(spark, data_dir)
    return encoding.unseen_categories(
        train, read_new_applications(spark, data_dir), text_columns(train)
    )


def encode_with_saved(applications: DataFrame, out_dir: str) -> DataFrame:
    """Encode applications in long format with the saved preprocessor; needs no training data."""
    preprocessor = Preprocessor.load(
        applications.sparkSession, Outputs(out_dir).preprocessor
    )
    return preprocessor.cells(preprocessor.transform(applications, [APPLICANT_KEY]))


def apply_saved_preprocessor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a preprocessor on application columns only, then encode the test set."""
    outputs = Outputs.at(spark, out_dir)
    train = read_labelled_applications(spark, data_dir, spread=True)
    Preprocessor.fit(train, exclude=(APPLICANT_KEY, LABEL)).save(
        spark, outputs.preprocessor
    )
    return encode_with_saved(
        read_new_applications(spark, data_dir, spread=True), outputs.root
    )


def train_valid_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled applications to a deterministic, exact-size 80/20 train/validation split."""
    labels = read_labelled_applications(spark, data_dir).select(APPLICANT_KEY, LABEL)
    return labels.withColumn("split", holdout_split(labels, APPLICANT_KEY))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled applications to two cross-validation folds, stratified by label."""
    labels = read_labelled_applications(spark, data_dir).select(APPLICANT_KEY, LABEL)
    return labels.withColumn("fold", stratified_fold(labels, APPLICANT_KEY, LABEL))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three sample weights per labelled application to correct for class imbalance."""
    labels = read_labelled_applications(spark, data_dir).select(APPLICANT_KEY, LABEL)
    return with_class_weights(labels, LABEL, POSITIVE_CLASS_WEIGHT)
