"""Stage 1: ingest the five raw tables into train, valid and test splits with history features."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from riskloom.operators.columns import require_columns, union_with_source
from riskloom.operators.joins import attach
from riskloom.operators.splits import holdout_split
from riskloom.plans.history import (
    HISTORY_COLUMNS,
    PREVIOUS_AMOUNTS,
    PREVIOUS_SUFFIX,
    HistoryTables,
)
from riskloom.plans.layout import (
    APPLICANT_KEY,
    HISTORY_TABLES,
    LABEL,
    LOAN_KEY,
    RAW_TABLES,
    SPLITS,
    Outputs,
)
from riskloom.runtime import ScratchTable, run_in_parallel
from riskloom.sources.csv_files import (
    infer_types,
    misfits_as_value_errors,
    read_csv_text,
    with_types,
)
from riskloom.sources.tables import read_tables, replace_table

# Columns required to build the features, with their types. Status columns stay strings even if
# every value in a batch happens to be numeric.
REQUIRED_COLUMNS = {
    "application_train": {APPLICANT_KEY: "bigint", LABEL: "bigint"},
    "application_test": {APPLICANT_KEY: "bigint"},
    "bureau": {
        LOAN_KEY: "bigint",
        APPLICANT_KEY: "bigint",
        "credit_active": "string",
        "amt_credit_sum": "double",
    },
    "bureau_balance": {
        LOAN_KEY: "bigint",
        "months_balance": "bigint",
        "status": "string",
    },
    "previous_application": {
        APPLICANT_KEY: "bigint",
        **dict.fromkeys(PREVIOUS_AMOUNTS, "double"),
        "flag_last_appl_per_contract": "string",
        "nflag_last_appl_in_day": "bigint",
        "name_contract_status": "string",
        "nflag_insured_on_approval": "double",
    },
}


def resolve_application_types(
    labelled_types: Mapping[str, str | None], new_types: Mapping[str, str | None]
) -> dict[str, str | None]:
    """Merge the column types inferred separately from the two application files.

    Only the labelled file determines whether a column is numeric or string, so new applications
    cannot change a model. They can only widen bigint to double or set an all-null column's type.
    """
    types = dict(new_types)
    for name, labelled_type in labelled_types.items():
        widens_to_double = (labelled_type, new_types.get(name)) == ("bigint", "double")
        types[name] = (
            new_types.get(name)
            if labelled_type is None or widens_to_double
            else labelled_type
        )
    return types | REQUIRED_COLUMNS["application_train"]


def with_split(labelled_df: DataFrame) -> DataFrame:
    """Add a ``split`` column assigning each labelled application to 'train' or 'valid'."""
    return labelled_df.withColumn("split", holdout_split(labelled_df, APPLICANT_KEY))


def write_splits(
    labelled_df: DataFrame, new_df: DataFrame, features: DataFrame, out_dir: str
) -> DataFrame:
    """Overwrite the three split tables and return their ids, labels and history features.

    All applications are enriched with `features` in a single join, which is fully materialized
    before any table is overwritten.
    """
    # Wrap rows in structs so each table keeps its own schema through the union.
    split_col = holdout_split(labelled_df, APPLICANT_KEY).alias("split")
    combined_df = labelled_df.select(
        APPLICANT_KEY, split_col, struct("*").alias("labelled")
    ).unionByName(
        new_df.select(
            APPLICANT_KEY, lit("test").alias("split"), struct("*").alias("new")
        ),
        allowMissingColumns=True,
    )

    def write_split(enriched_df: DataFrame, split: str) -> DataFrame:
        struct_name, source_df = (
            ("new", new_df) if split == "test" else ("labelled", labelled_df)
        )
        label_cols = [] if split == "test" else [LABEL]
        existing_cols = {name.lower() for name in source_df.columns}
        feature_cols = [
            col(name).alias(name + PREVIOUS_SUFFIX if name in existing_cols else name)
            for name in features.drop(APPLICANT_KEY).columns
        ]
        split_df = enriched_df.filter(col("split") == split).select(
            f"{struct_name}.*", *feature_cols
        )
        stored_df = replace_table(split_df, Outputs(out_dir).split(split))
        return stored_df.select(APPLICANT_KEY, *label_cols, *HISTORY_COLUMNS)

    with ScratchTable(
        attach(combined_df, features, APPLICANT_KEY), partition_by=["split"]
    ) as enriched_df:
        write_tasks = [partial(write_split, enriched_df, split) for split in SPLITS]
        return union_with_source(
            dict(zip(SPLITS, run_in_parallel(labelled_df.sparkSession, *write_tasks))),
            "split",
        )


def ingest_csv(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Ingest the five ``<csv_dir>/<table>.csv`` files, parsing each only once.

    Fails before writing any output if a file or required column is missing, or if a value cannot
    be cast to its column's type.
    """
    paths = [f"{csv_dir}/{name}.csv" for name in RAW_TABLES]
    raw_dfs = run_in_parallel(
        spark, *[partial(read_csv_text, spark, path) for path in paths]
    )
    for name, df in zip(RAW_TABLES, raw_dfs):
        require_columns(df, REQUIRED_COLUMNS[name], f"{name}.csv")
    labelled_df, new_df, *history_dfs = raw_dfs
    require_columns(new_df, labelled_df.drop(LABEL).columns, "application_test.csv")
    typed_history_dfs = [
        with_types(df, REQUIRED_COLUMNS[name], f"{name}.csv")
        for name, df in zip(HISTORY_TABLES, history_dfs)
    ]

    with ExitStack() as stack, misfits_as_value_errors():

        def materialize(df: DataFrame) -> DataFrame:
            return stack.enter_context(ScratchTable(df))

        def parse_and_infer_types(df: DataFrame) -> tuple[DataFrame, dict]:
            parsed_df = materialize(df)
            return parsed_df, infer_types(parsed_df)

        (labelled_df, labelled_types), (new_df, new_types), features = run_in_parallel(
            spark,
            partial(parse_and_infer_types, labelled_df),
            partial(parse_and_infer_types, new_df),
            partial(materialize, HistoryTables(*typed_history_dfs).features()),
        )
        types = resolve_application_types(labelled_types, new_types)
        labelled_df = with_types(labelled_df, types, "application_train.csv")
        new_df = with_types(new_df, types, "application_test.csv")
        return write_splits(labelled_df, new_df, features, out_dir)


def ingest_parquet(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Ingest the raw Parquet tables in `data_dir`."""
    labelled_df, new_df, *history_dfs = read_tables(spark, data_dir, RAW_TABLES)
    return write_splits(
        labelled_df, new_df, HistoryTables(*history_dfs).features(), out_dir
    )


def applicant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's split, label and 20 history features without writing output."""
    labelled_df, new_df, *history_dfs = read_tables(spark, data_dir, RAW_TABLES)
    applications = with_split(labelled_df.select(APPLICANT_KEY, LABEL)).unionByName(
        new_df.select(APPLICANT_KEY, lit("test").alias("split")),
        allowMissingColumns=True,
    )
    return HistoryTables(*history_dfs).attach_to(
        applications.select("split", APPLICANT_KEY, LABEL)
    )
