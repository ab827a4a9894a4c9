"""Stage 2: encode the stored splits as feature matrices, fitting on the train split only."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.operators.columns import union_with_source
from riskloom.operators.joins import attach
from riskloom.operators.preprocessor import Preprocessor
from riskloom.plans.history import HistoryTables, latest_lenders
from riskloom.plans.ingest import ingest_parquet, with_split, write_splits
from riskloom.plans.layout import (
    APPLICANT_KEY,
    LABEL,
    RAW_TABLES,
    SPLITS,
    Outputs,
    read_labelled_applications,
)
from riskloom.runtime import ScratchTable, run_in_parallel
from riskloom.sources import files
from riskloom.sources.tables import read_tables, replace_table


def _fit(train: DataFrame, null_levels: bool = False) -> Preprocessor:
    return Preprocessor.fit(
        train, exclude=(APPLICANT_KEY, LABEL), null_levels=null_levels
    )


def _encode(preprocessor: Preprocessor, rows: DataFrame, split: str) -> DataFrame:
    passthrough_cols = [APPLICANT_KEY] if split == "test" else [APPLICANT_KEY, LABEL]
    return preprocessor.transform(rows, passthrough_cols, clip=split == "train")


@dataclass(frozen=True)
class LabelledMatrices:
    """The train and validation feature matrices used as input to experiments."""

    preprocessor: Preprocessor
    train: DataFrame
    valid: DataFrame

    @classmethod
    @contextmanager
    def open(cls, spark: SparkSession, data_dir: str) -> Iterator[LabelledMatrices]:
        """Load the matrices from `data_dir` if present, otherwise build them from its raw tables.

        Newly built matrices depend on a scratch table that is deleted when the ``with`` block exits.
        """
        outputs = Outputs(data_dir)
        if files.exists(spark, outputs.matrix("train")):
            stored_matrices = [
                spark.read.parquet(outputs.matrix(split))
                for split in ("train", "valid")
            ]
            yield cls(Preprocessor.load(spark, outputs.preprocessor), *stored_matrices)
            return
        history, labelled_df = run_in_parallel(
            spark,
            lambda: HistoryTables.read(spark, data_dir),
            lambda: with_split(read_labelled_applications(spark, data_dir)),
        )
        with ScratchTable(history.attach_to(labelled_df)) as applications:
            train = applications.filter("split = 'train'").drop("split")
            valid = applications.filter("split = 'valid'")
            preprocessor = _fit(train)
            yield cls(
                preprocessor,
                _encode(preprocessor, train, "train"),
                _encode(preprocessor, valid, "valid"),
            )

    @property
    def both(self) -> DataFrame:
        return union_with_source({"train": self.train, "valid": self.valid}, "split")


def write_matrices(
    spark: SparkSession, out_dir: str, null_levels: bool = False
) -> DataFrame:
    """Fit and save the preprocessor, then write the three matrices and their feature names.

    Returns the stored matrices in long format, with one row per applicant and source column.
    """
    outputs = Outputs(out_dir)
    preprocessor = _fit(spark.read.parquet(outputs.split("train")), null_levels)
    preprocessor.save(spark, outputs.preprocessor)

    def write_matrix(split: str) -> DataFrame:
        matrix = _encode(preprocessor, spark.read.parquet(outputs.split(split)), split)
        return replace_table(matrix, outputs.matrix(split))

    *matrices, _ = run_in_parallel(
        spark,
        *[partial(write_matrix, split) for split in SPLITS],
        lambda: replace_table(preprocessor.catalog(spark), outputs.feature_names),
    )
    return preprocessor.cells(union_with_source(dict(zip(SPLITS, matrices)), "split"))


def prepare_feature_matrices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run stages 1 and 2 on Parquet tables and return all three matrices in long format."""
    outputs = Outputs.at(spark, out_dir)
    ingest_parquet(spark, data_dir, outputs.root)
    return write_matrices(spark, outputs.root)


def prepare_with_null_levels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run stages 1 and 2, adding the latest lender and encoding null as a separate category.

    Returns the active one-hot indicator, if any, for each categorical value in the stored matrices.
    """
    outputs = Outputs.at(spark, out_dir)
    labelled_df, new_df, *history_dfs = read_tables(spark, data_dir, RAW_TABLES)
    history = HistoryTables(*history_dfs)
    features = attach(history.features(), latest_lenders(history.bureau), APPLICANT_KEY)
    write_splits(labelled_df, new_df, features, outputs.root)
    long_df = write_matrices(spark, outputs.root, null_levels=True)

    preprocessor = Preprocessor.load(spark, outputs.preprocessor)
    levels_df = spark.read.parquet(outputs.feature_names).select(
        "feature_index", "category"
    )
    categorical_df = long_df.filter(
        col("column_name").isin(preprocessor.vocabulary.names)
    )
    return attach(categorical_df, levels_df, "feature_index", hot_keys=True).select(
        *("split", APPLICANT_KEY, "column_name", "feature_index", "category"),
        lit(preprocessor.width).alias("matrix_width"),
    )


def feature_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the feature catalog: each feature's index, name and fitted statistics."""
    with LabelledMatrices.open(spark, data_dir) as matrices:
        catalog = matrices.preprocessor.catalog(spark)
    return replace_table(catalog, Outputs.at(spark, out_dir).feature_names)
