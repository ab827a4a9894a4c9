"""Credit history features: aggregate balances by loan, then loans and applications by applicant.

History rows are not deduplicated, and strings are matched exactly. An applicant with no rows in
a table gets null for all of its features, which distinguishes "no history" from "nothing owed".
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, struct

from riskloom.operators.columns import union_with_source
from riskloom.operators.joins import attach, audit_join_keys
from riskloom.operators.rollup import Mode, count, count_if, mean, rollup, total
from riskloom.plans.layout import (
    APPLICANT_KEY,
    HISTORY_TABLES,
    LOAN_KEY,
    read_labelled_applications,
    read_new_applications,
)
from riskloom.sources.tables import read_table, read_tables

PREVIOUS_AMOUNTS = ("amt_annuity", "amt_application", "amt_credit", "amt_goods_price")
PREVIOUS_SUFFIX = "_previous"
IS_ACTIVE = "credit_active = 'Active'"
IS_APPROVED = "name_contract_status = 'Approved'"
IS_REFUSED = "name_contract_status = 'Refused'"

LOAN_FEATURES = (
    count("bureau_balance_count"),
    total("total_months_balance", "months_balance"),
    Mode("status_frequency", "status"),
)
BUREAU_FEATURES = (
    count("bureau_count"),
    mean("amt_credit_mean", "amt_credit_sum"),
    count_if("active_loans", IS_ACTIVE),
    count_if("closed_loans", f"NOT {IS_ACTIVE}"),
    total("bureau_balance_count", "bureau_balance_count"),
    total("total_months_balance", "total_months_balance"),
    Mode("status_frequency", "status_frequency"),
)
PREVIOUS_FEATURES = (
    count("previous_application_count"),
    *(total(f"total_{amount}", amount) for amount in PREVIOUS_AMOUNTS),
    count_if("approved_last_appl_per_contract", "flag_last_appl_per_contract = 'Y'"),
    count_if(
        "not_approved_last_appl_per_contract", "flag_last_appl_per_contract = 'N'"
    ),
    Mode("nflag_last_appl_in_day", "nflag_last_appl_in_day"),
    count_if("name_contract_status_approved", IS_APPROVED),
    count_if("name_contract_status_refused", IS_REFUSED),
    count_if("name_contract_status_canceled", "name_contract_status = 'Canceled'"),
    count_if("name_contract_status_unused", "name_contract_status = 'Unused offer'"),
    Mode("nflag_insured_on_approval", "nflag_insured_on_approval"),
)
HISTORY_COLUMNS = tuple(feature.name for feature in BUREAU_FEATURES + PREVIOUS_FEATURES)


def loan_features(balances: DataFrame) -> DataFrame:
    """Aggregate monthly balances into three features per bureau loan."""
    return rollup(balances, LOAN_KEY, LOAN_FEATURES)


def attach_loan_features(bureau: DataFrame, loans: DataFrame) -> DataFrame:
    return attach(bureau, loans, LOAN_KEY, hot_keys=True)


def bureau_features(bureau: DataFrame, loans: DataFrame) -> DataFrame:
    """Aggregate bureau loans into seven features per applicant.

    The status is the mode of the per-loan modes, not of the monthly records.
    """
    return rollup(attach_loan_features(bureau, loans), APPLICANT_KEY, BUREAU_FEATURES)


def previous_features(previous_applications: DataFrame) -> DataFrame:
    """Aggregate previous applications into thirteen features per applicant."""
    return rollup(previous_applications, APPLICANT_KEY, PREVIOUS_FEATURES)


def latest_lenders(bureau: DataFrame) -> DataFrame:
    """Return the lender of each applicant's latest bureau loan, breaking ties by ascending name."""
    valid_loans = bureau.dropna(subset=["lender", "days_credit"])
    latest_lender = F.min(struct(bitwise_not("days_credit"), "lender"))["lender"]
    return valid_loans.groupBy(APPLICANT_KEY).agg(latest_lender.alias("latest_lender"))


@dataclass(frozen=True)
class HistoryTables:
    """The bureau loan, monthly balance and previous application tables."""

    bureau: DataFrame
    balances: DataFrame
    previous: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> HistoryTables:
        return cls(*read_tables(spark, data_dir, HISTORY_TABLES))

    def _rollups(self) -> tuple[DataFrame, DataFrame]:
        bureau_rollup = bureau_features(self.bureau, loan_features(self.balances))
        return bureau_rollup, previous_features(self.previous)

    def features(self) -> DataFrame:
        """Return the 20 history features for every applicant with any history."""
        bureau_rollup, previous_rollup = self._rollups()
        return bureau_rollup.join(previous_rollup, APPLICANT_KEY, "full")

    def attach_to(self, applications: DataFrame) -> DataFrame:
        """Left join the 20 history features to `applications` on the applicant key."""
        bureau_rollup, previous_rollup = self._rollups()
        return attach(
            attach(applications, bureau_rollup, APPLICANT_KEY),
            previous_rollup,
            APPLICANT_KEY,
            PREVIOUS_SUFFIX,
        )


def loan_balance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the monthly balance history to one row per bureau loan."""
    return loan_features(read_table(spark, data_dir, "bureau_balance"))


def loans_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join monthly balance aggregates to bureau rows; loans without balances get nulls."""
    bureau = read_table(spark, data_dir, "bureau")
    loans = bureau.select(LOAN_KEY, APPLICANT_KEY, "credit_active", "amt_credit_sum")
    return attach_loan_features(loans, loan_balance_rollup(spark, data_dir))


def applicant_bureau_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's loans at other lenders into seven features."""
    bureau = read_table(spark, data_dir, "bureau")
    return bureau_features(bureau, loan_balance_rollup(spark, data_dir))


def applicant_previous_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's previous applications into thirteen features."""
    return previous_features(read_table(spark, data_dir, "previous_application"))


def applicant_approval_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approval and refusal rates of each applicant's previous applications."""
    aggregations = (
        count("rows"),
        count_if("approved", IS_APPROVED),
        count_if("refused", IS_REFUSED),
    )
    status_counts = rollup(
        read_table(spark, data_dir, "previous_application"), APPLICANT_KEY, aggregations
    )
    return status_counts.selectExpr(
        APPLICANT_KEY,
        "rows AS previous_application_count",
        "approved / rows AS approval_rate",
        "refused / rows AS refusal_rate",
    )


def join_previous_with_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join current amounts with previous application totals, suffixing conflicting column names."""
    current_amounts = read_labelled_applications(spark, data_dir).select(
        APPLICANT_KEY, "amt_credit", "amt_annuity", "amt_goods_price"
    )
    aggregations = [total(amount, amount) for amount in PREVIOUS_AMOUNTS]
    previous_totals = rollup(
        read_table(spark, data_dir, "previous_application"), APPLICANT_KEY, aggregations
    )
    return attach(current_amounts, previous_totals, APPLICANT_KEY, PREVIOUS_SUFFIX)


def history_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the three history joins for orphans, unmatched or duplicate parents and key skew."""
    history = HistoryTables.read(spark, data_dir)
    applicant_keys = read_labelled_applications(spark, data_dir).select(APPLICANT_KEY)
    applicant_keys = applicant_keys.union(
        read_new_applications(spark, data_dir).select(APPLICANT_KEY)
    )
    audits = {
        "bureau_balance": audit_join_keys(history.balances, history.bureau, LOAN_KEY),
        "bureau": audit_join_keys(history.bureau, applicant_keys, APPLICANT_KEY),
        "previous_application": audit_join_keys(
            history.previous, applicant_keys, APPLICANT_KEY
        ),
    }
    return union_with_source(audits, "child_table")
