from functools import partial

import pytest
from pyspark.sql.functions import expr

from riskloom.operators.joins import attach, having_key, audit_join_keys
from riskloom.operators.rollup import (
    Mode,
    count,
    count_if,
    final_aggregate,
    maximum,
    mean,
    rollup,
    partial_aggregate,
    partial_merge_exprs,
    total,
)
from riskloom.plans import history
from riskloom.sources.tables import local_table
from tests.helpers import assert_tables_equal, rows, settings

SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.shuffle.partitions": "40",
}


def test_all_null_group_has_zero_sum_and_null_mean(spark):
    df = local_table(spark, [(1, None), (1, None)], "k int, v double")
    measures = [
        count("n"),
        total("sum", "v"),
        mean("mean", "v"),
        count_if("big", "v > 1"),
    ]
    assert rows(rollup(df, "k", measures)) == [(1, 2, 0.0, None, 0)]


def test_mode_counts_nulls_but_prefers_non_null_on_ties(spark):
    groups = {
        1: ["b", None, None],
        2: ["b", "a"],
        3: [None, "a"],
        4: ["\U0001f381", "\uff21"],
    }
    df = local_table(
        spark, [(k, v) for k, vs in groups.items() for v in vs], "k int, v string"
    )
    modes_df = rollup(df, "k", [Mode("mode", "v")])
    assert rows(modes_df, "k") == [(1, None), (2, "a"), (3, "a"), (4, "\uff21")]


def test_applicant_status_is_mode_of_per_loan_modes(spark):
    balances_df = local_table(
        spark,
        [(1, 0, "C")] * 5 + [(2, -1, "X"), (3, -2, "X")],
        "sk_id_bureau bigint, months_balance bigint, status string",
    )
    bureau_df = local_table(
        spark,
        [
            (1, 7, "Active", 1.0),
            (2, 7, "Sold", 2.0),
            (3, 7, None, None),
            (4, 8, "Closed", None),
        ],
        "sk_id_bureau bigint, sk_id_curr bigint, credit_active string, amt_credit_sum double",
    )
    features_df = history.bureau_features(bureau_df, history.loan_features(balances_df))
    assert rows(features_df, "sk_id_curr") == [
        (7, 3, 1.5, 1, 1, 7, -3, "X"),
        (8, 1, None, 0, 1, 0, 0, None),
    ]


def test_merged_partial_aggregates_match_full_rollup(spark):
    columns = "id", "id % 7 AS k", "nullif(id * id % 5, 1) AS a", "id % 3 AS b"
    df = spark.range(600).selectExpr(*columns)
    measures = [
        Mode("a", "a"),
        mean("mean", "id"),
        Mode("b", "b"),
        maximum("last", "id"),
    ]
    first_df, second_df = (
        partial_aggregate(df.filter(predicate), "k", measures)
        for predicate in ("id < 100", "id >= 100")
    )
    merge_exprs = partial_merge_exprs(measures)
    agg_columns = [expr(sql).alias(name) for name, sql in merge_exprs.items()]
    merged_df = (
        first_df.union(second_df)
        .groupBy(*first_df.drop(*merge_exprs).columns)
        .agg(*agg_columns)
    )
    assert_tables_equal(
        final_aggregate(merged_df, "k", measures), rollup(df, "k", measures)
    )


@pytest.mark.parametrize("hot_keys", [False, True])
def test_attach_suffixes_only_colliding_columns_and_never_matches_null_keys(
    spark, hot_keys
):
    left_df = local_table(spark, [(1, "l"), (2, "m"), (None, "n")], "k int, X string")
    right_df = local_table(
        spark, [(1, "r", 5), (None, "s", 6)], "K int, x string, y int"
    )
    joined_df = attach(left_df, right_df, "k", "_previous", hot_keys)
    assert joined_df.columns == ["k", "X", "x_previous", "y"]
    assert rows(joined_df, "X") == [
        (1, "l", "r", 5),
        (2, "m", None, None),
        (None, "n", None, None),
    ]


@pytest.mark.parametrize("join", [partial(attach, hot_keys=True), having_key])
def test_hot_key_triggers_skew_join(spark, join):
    left_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "rand(1) AS v"
    )
    right_df = spark.range(90_000).groupBy(expr("id + 0 AS k")).count()
    with settings(spark, SKEW_JOIN_SETTINGS):
        joined_df = join(left_df, right_df, "k")
        assert joined_df.toArrow().num_rows == 90_000
        assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_applicant_rollup_uses_skew_join_for_hot_loan_key(spark):
    bureau_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS sk_id_bureau",
        "id AS sk_id_curr",
        "'Active' AS credit_active",
        "sin(id) AS amt_credit_sum",
    )
    balances_df = bureau_df.selectExpr(
        "sk_id_bureau", "-1L AS months_balance", "'C' AS status"
    )
    with settings(spark, SKEW_JOIN_SETTINGS):
        features_df = history.bureau_features(
            bureau_df, history.loan_features(balances_df)
        )
        assert (
            features_df.toArrow()["bureau_balance_count"].to_pylist().count(30_000)
            == 30_000
        )
        assert (
            "skew=true" in features_df._jdf.queryExecution().executedPlan().toString()
        )


def test_join_key_audit_handles_empty_child_table(spark):
    parent_df = local_table(spark, [(1,), (1,), (2,)], "k bigint")
    assert rows(audit_join_keys(parent_df.limit(0), parent_df, "k")) == [
        (0, 0, 0, 2, 2, 1, 0)
    ]


def test_rollups_prune_unused_columns(spark, data_dir):
    plan = (
        history.applicant_approval_rates(spark, data_dir)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "struct<sk_id_curr:bigint,name_contract_status:string>" in plan.toString()
