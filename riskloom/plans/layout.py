"""Source table and column names, and the directory layout of job outputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.columns import numeric_columns
from riskloom.runtime import new_scratch_path
from riskloom.sources.tables import read_table

APPLICANT_KEY = "sk_id_curr"
LOAN_KEY = "sk_id_bureau"
LABEL = "target"
CLASS_NAMES = {0: "Non-Default", 1: "Default"}

APPLICATION_TABLES = ("application_train", "application_test")
HISTORY_TABLES = ("bureau", "bureau_balance", "previous_application")
RAW_TABLES = APPLICATION_TABLES + HISTORY_TABLES
SPLITS = ("train", "valid", "test")


def read_labelled_applications(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    return read_table(spark, data_dir, "application_train", spread)


def read_new_applications(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    return read_table(spark, data_dir, "application_test", spread)


def numeric_feature_columns(applications: DataFrame) -> list[str]:
    """Return the numeric column names, excluding the applicant key and the label."""
    return numeric_columns(applications, exclude=(APPLICANT_KEY, LABEL))


@dataclass(frozen=True)
class Outputs:
    """Paths within an output directory. Jobs sharing a root can read each other's outputs."""

    root: str

    @classmethod
    def at(cls, spark: SparkSession, out_dir: str | None) -> Outputs:
        """Use `out_dir` as the root, defaulting to a new scratch path on shared cluster storage."""
        return cls(out_dir or new_scratch_path(spark, "outputs"))

    def __truediv__(self, name: str) -> str:
        return f"{self.root}/{name}"

    def split(self, name: str) -> str:
        return self / f"splits/{name}"

    def matrix(self, split: str) -> str:
        return self / f"matrices/{split}"

    def explanation(self, name: str) -> str:
        return self / f"explanations/{name}"

    @property
    def feature_names(self) -> str:
        return self / "feature_names"

    @property
    def preprocessor(self) -> str:
        return self / "preprocessor"

    @property
    def model(self) -> str:
        return self / "model"

    @property
    def runs(self) -> str:
        return self / "runs"

    @property
    def leaderboard(self) -> str:
        return self / "leaderboard"

    @property
    def selected_run(self) -> str:
        """Path of the file containing the leaderboard's logged run id."""
        return self / "selected_run"

    @property
    def evaluation(self) -> str:
        return self / "evaluation"

    @property
    def predictions(self) -> str:
        return self / "predictions"
