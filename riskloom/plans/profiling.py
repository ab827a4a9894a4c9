"""Data profiling for the raw tables: individual reports and the full exploratory report job."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.operators import distributions, profile, sketches
from riskloom.operators.cleaning import is_sparse
from riskloom.operators.columns import require_columns, union_with_source, text_columns
from riskloom.plans.layout import (
    APPLICANT_KEY,
    CLASS_NAMES,
    LABEL,
    LOAN_KEY,
    RAW_TABLES,
    Outputs,
    read_labelled_applications,
    numeric_feature_columns,
)
from riskloom.runtime import ScratchTable, run_in_parallel
from riskloom.sources.csv_files import parsed_csv
from riskloom.sources.tables import local_table, read_table, replace_table

SKETCHED_QUANTILES = (0.025, 0.25, 0.5, 0.75, 0.975)
SKEW_PRONE_COLUMNS = {
    "bureau": (APPLICANT_KEY, "lender"),
    "bureau_balance": (LOAN_KEY,),
    "previous_application": (APPLICANT_KEY,),
}

# The exploratory report drops columns above this null percentage and ranks those with the most
# nulls. Of the remaining columns, it profiles the third to eighth numeric and the first five
# categorical ones in detail.
REPORT_MAX_MISSING_PCT = 50
REPORT_TOP_MISSING_COLUMNS = 10
REPORT_NUMERIC = slice(2, 8)
REPORT_CATEGORICAL = slice(0, 5)


def _profile_raw_tables(
    spark: SparkSession, data_dir: str, report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    def profile_table(name: str) -> DataFrame:
        return report(read_table(spark, data_dir, name))

    reports = run_in_parallel(
        spark, *[partial(profile_table, name) for name in RAW_TABLES]
    )
    return union_with_source(dict(zip(RAW_TABLES, reports)), "table_name")


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns and columns per data type in each raw table."""
    return _profile_raw_tables(spark, data_dir, profile.shape)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that have an exact duplicate in each raw table."""
    return _profile_raw_tables(spark, data_dir, profile.duplicates)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column in each raw table and rank the columns by null count."""
    return _profile_raw_tables(spark, data_dir, profile.missing_profile)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five labelled applications with the smallest ids, in long format."""
    return profile.preview(read_labelled_applications(spark, data_dir), APPLICANT_KEY)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts, mean, stddev, min, max and quartiles for each application column."""
    return distributions.describe(
        read_labelled_applications(spark, data_dir, spread=True)
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of default and non-default applications."""
    return profile.class_distribution(
        read_labelled_applications(spark, data_dir), LABEL, CLASS_NAMES
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 50 equal-width bins for each numeric feature."""
    applications = read_labelled_applications(spark, data_dir, spread=True)
    return distributions.histograms(applications, numeric_feature_columns(applications))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each categorical feature."""
    applications = read_labelled_applications(spark, data_dir)
    return profile.top_categories(applications, text_columns(applications))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for each numeric feature."""
    applications = read_labelled_applications(spark, data_dir, spread=True)
    return distributions.box_stats(applications, numeric_feature_columns(applications))


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per applicant and feature whose value is outside the box-plot fences."""
    applications = read_labelled_applications(spark, data_dir, spread=True)
    return distributions.box_outliers(
        applications, APPLICANT_KEY, numeric_feature_columns(applications)
    )


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate clipping bounds and quartiles per numeric feature in one pass (0.1% rank error)."""
    applications = read_labelled_applications(spark, data_dir, spread=True)
    columns = numeric_feature_columns(applications)
    return sketches.approx_quantiles(applications, columns, SKETCHED_QUANTILES)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys and lenders in at least 1% of a history table's rows, using a one-pass sketch."""
    reports = {}
    for name, columns in SKEW_PRONE_COLUMNS.items():
        df = read_table(spark, data_dir, name)
        frequent_by_column = {
            column: sketches.frequent_values(df, column) for column in columns
        }
        reports[name] = union_with_source(frequent_by_column, "column_name")
    return union_with_source(reports, "table_name")


def _column_overview(applications: DataFrame) -> list[tuple]:
    """Return each column's name, position, type, null statistics, null rank and report role."""
    missing_stats = {
        row.column_name: row for row in profile.missing_profile(applications).collect()
    }
    row_count, overview = applications.count(), []
    for column_no, (name, dtype) in enumerate(applications.dtypes, start=1):
        _, missing_count, missing_pct, rank, _ = missing_stats[name]
        if name.lower() == LABEL:
            role = "label"
        elif is_sparse(missing_count, row_count, REPORT_MAX_MISSING_PCT):
            role = "dropped"
        else:
            role = "categorical" if dtype == "string" else "numeric"
        reported_rank = rank if rank and rank <= REPORT_TOP_MISSING_COLUMNS else None
        overview.append(
            (name, column_no, dtype, missing_count, missing_pct, reported_rank, role)
        )
    return overview


def write_exploratory_report(applications: DataFrame, out_dir: str) -> DataFrame:
    """Write the exploratory report tables and return the overview, with one row per column."""
    spark = applications.sparkSession
    outputs = Outputs(out_dir)
    require_columns(applications, [APPLICANT_KEY, LABEL], "the labelled applications")
    overview = _column_overview(applications)
    numeric_cols = [name for name, *_, role in overview if role == "numeric"][
        REPORT_NUMERIC
    ]
    categorical_cols = [name for name, *_, role in overview if role == "categorical"][
        REPORT_CATEGORICAL
    ]

    def write_report(name: str, report: Callable[..., DataFrame], *args) -> DataFrame:
        return replace_table(report(applications, *args), outputs / f"profile/{name}")

    summary_df, *_ = run_in_parallel(
        spark,
        partial(write_report, "summary", distributions.describe),
        partial(write_report, "box_stats", distributions.box_stats, numeric_cols),
        partial(
            write_report,
            "box_outliers",
            distributions.box_outliers,
            APPLICANT_KEY,
            numeric_cols,
        ),
        partial(write_report, "histograms", distributions.histograms, numeric_cols),
        partial(
            write_report, "top_categories", profile.top_categories, categorical_cols
        ),
        partial(write_report, "duplicates", profile.duplicates),
        partial(write_report, "preview", profile.preview, APPLICANT_KEY),
        partial(
            write_report,
            "class_balance",
            profile.class_distribution,
            LABEL,
            CLASS_NAMES,
        ),
        partial(write_report, "shape", profile.shape),
    )
    overview_df = local_table(
        spark,
        overview,
        "column_name string, column_no int, dtype string, missing_count bigint,"
        " missing_pct double, missing_rank int, role string",
    )
    numeric_stats_df = summary_df.filter(col("column_name").isin(numeric_cols)).select(
        "column_name", "mean", "median", "std", "min_value", "max_value"
    )
    report = overview_df.join(numeric_stats_df, "column_name", "left")
    return replace_table(report, outputs / "profile/columns")


def profile_csv(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Write the exploratory report for ``application_train.csv``, parsing the file only once."""
    with (
        parsed_csv(spark, f"{csv_dir}/application_train.csv") as typed_df,
        ScratchTable(typed_df) as applications,
    ):
        return write_exploratory_report(applications, out_dir)
