"""Ingest credit bureau deliveries: CSV lines of new loans and weekly incremental history."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.operators.joins import having_key
from riskloom.operators.rollup import (
    final_aggregate,
    maximum,
    rollup,
    partial_aggregate,
    partial_merge_exprs,
)
from riskloom.plans.history import BUREAU_FEATURES, LOAN_FEATURES, attach_loan_features
from riskloom.plans.layout import APPLICANT_KEY, LOAN_KEY, Outputs
from riskloom.runtime import run_in_parallel
from riskloom.sources import files
from riskloom.sources.csv_lines import LineSchema, infer_schemas
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.tables import read_table, replace_table

LOAN_LINE_SCHEMA = LineSchema(
    types={
        LOAN_KEY: "bigint",
        APPLICANT_KEY: "bigint",
        "lender": "string",
        "credit_active": "string",
        "days_credit": "bigint",
        "amt_credit_sum": "double",
    },
    keys=(LOAN_KEY, APPLICANT_KEY),
)
DATED_LOAN_FEATURES = (*LOAN_FEATURES, maximum("last_report", "delivery"))
DATED_BUREAU_FEATURES = (
    *BUREAU_FEATURES,
    maximum("last_delivery", "greatest(delivery, last_report)"),
)


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each delivered file from all of its records."""
    return infer_schemas(read_table(spark, data_dir, "bureau_csv_lines", spread=True))


def csv_load_checked(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load valid loans, quarantine invalid lines and return each line's validation result."""
    outputs = Outputs.at(spark, out_dir)
    lines = read_table(spark, data_dir, "bureau_csv_lines", spread=True)
    loans, quarantine = LOAN_LINE_SCHEMA.load(
        lines, outputs / "loans", outputs / "quarantine"
    )
    return (
        loans.withColumn("verdict", lit("ok"))
        .unionByName(quarantine, allowMissingColumns=True)
        .select("line_id", "verdict", *LOAN_LINE_SCHEMA.types)
    )


@dataclass(frozen=True)
class BureauFeatureStore:
    """Store of the seven bureau features per applicant, updated incrementally per delivery.

    Loans are partitioned by delivery number. Monthly balances are merged into partial aggregates
    per loan, so they are never rescanned. Only affected applicants are recomputed and upserted.
    An interrupted delivery is safe to retry, and a monthly balance may arrive before or after
    its loan.
    """

    spark: SparkSession
    path: str

    @property
    def features(self) -> KeyedTable:
        """The feature table; ``last_delivery`` is the latest delivery affecting the applicant."""
        return KeyedTable(self.spark, f"{self.path}/features", [APPLICANT_KEY])

    def apply(self, delivery_id: int, bureau: DataFrame, balances: DataFrame) -> None:
        """Merge a delivery of new rows into the store, skipping it if already applied."""
        marker_path = f"{self.path}/applied/{delivery_id}"
        if files.exists(self.spark, marker_path):
            return
        loans = bureau.select(
            LOAN_KEY, APPLICANT_KEY, "credit_active", "amt_credit_sum"
        )
        new_partials = partial_aggregate(
            balances.withColumn("delivery", lit(delivery_id)),
            LOAN_KEY,
            DATED_LOAN_FEATURES,
        )
        merge_exprs = partial_merge_exprs(DATED_LOAN_FEATURES)
        merge_keys = new_partials.drop(*merge_exprs).columns
        partials_table = KeyedTable(
            self.spark, f"{self.path}/months", merge_keys, merge_exprs
        )
        run_in_parallel(
            self.spark,
            partial(replace_table, loans, f"{self.path}/loans/delivery={delivery_id}"),
            partial(partials_table.upsert, new_partials, tag=delivery_id),
        )

        loan_schema = loans.withColumn("delivery", lit(delivery_id)).schema
        affected_loans = self.spark.read.schema(loan_schema).parquet(
            f"{self.path}/loans"
        )
        affected_partials = partials_table.read()
        if self.features.exists():
            updated_loans = having_key(
                affected_loans.select(LOAN_KEY, APPLICANT_KEY), balances, LOAN_KEY
            )
            applicant_keys = loans.select(APPLICANT_KEY).union(
                updated_loans.select(APPLICANT_KEY)
            )
            affected_loans = having_key(affected_loans, applicant_keys, APPLICANT_KEY)
            affected_partials = partials_table.read(
                partial(having_key, others=affected_loans, key=LOAN_KEY)
            )
        loan_aggregates = final_aggregate(
            affected_partials, LOAN_KEY, DATED_LOAN_FEATURES
        )
        self.features.upsert(
            rollup(
                attach_loan_features(affected_loans, loan_aggregates),
                APPLICANT_KEY,
                DATED_BUREAU_FEATURES,
            )
        )
        files.write_text(self.spark, marker_path, "")
