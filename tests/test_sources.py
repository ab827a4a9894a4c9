from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import left, lit

from riskloom.plans.deliveries import BureauFeatureStore, csv_load_checked
from riskloom.plans.history_sql import APPLICANT_BUREAU_ROLLUP
from riskloom.sources import files, keyed_table
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.tables import local_table, read_table, read_tables
from tests.helpers import assert_tables_equal, get_file_mtimes, rows, run_sql, settings


def test_read_table_repartitions_only_with_too_few_files_for_cores(spark, out_dir):
    cores = spark.sparkContext.defaultParallelism
    for n_files, expect_shuffle in ((1, cores > 2), (cores, False)):
        spark.range(0, 400_000, 1, n_files).write.parquet(
            f"{out_dir}/t.parquet", "overwrite"
        )
        plan = (
            read_table(spark, out_dir, "t", spread=True)
            ._jdf.queryExecution()
            .executedPlan()
        )
        assert ("Exchange" in plan.toString()) == expect_shuffle


def test_csv_reload_overwrites_loans_and_quarantine(spark, odd_dir, out_dir):
    csv_load_checked(spark, odd_dir, out_dir)
    validation_df = csv_load_checked(spark, odd_dir, out_dir).select(
        "line_id", "verdict"
    )
    lines_df = read_table(spark, odd_dir, "bureau_csv_lines")
    assert validation_df.count() == lines_df.filter("line_no > 1").count()
    invalid_df = lines_df.join(validation_df.filter("verdict != 'ok'"), "line_id")
    assert_tables_equal(spark.read.parquet(f"{out_dir}/quarantine"), invalid_df)


def values(spark, *records):
    return local_table(spark, records, "k bigint, v string")


def test_upsert_writes_only_incoming_rows_and_scales_file_count_with_size(
    spark, out_dir
):
    def upsert_and_count_rows_per_file(table, df, prefix):
        mtimes_before = get_file_mtimes(out_dir)
        table.upsert(df.selectExpr("id AS k", f"'{prefix} ' || md5(string(id)) AS v"))
        assert mtimes_before.items() <= get_file_mtimes(out_dir).items()
        new_files = [
            path
            for path in get_file_mtimes(out_dir).keys() - mtimes_before
            if path.suffix == ".parquet"
        ]
        return [pq.read_metadata(path).num_rows for path in new_files]

    table = KeyedTable(spark, out_dir, ["k"])
    aqe_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
    with settings(spark, aqe_settings):
        assert (
            len(upsert_and_count_rows_per_file(table, spark.range(50_000), "old")) > 3
        )
        assert upsert_and_count_rows_per_file(
            table, spark.range(0, 50_001, 100), "new"
        ) == [501]
    assert rows(table.read().groupBy(left("v", lit(3))).count(), "count") == [
        ("new", 501),
        ("old", 49_500),
    ]


def test_compaction_merges_small_versions_and_skips_large_version(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_VERSIONS", 3)
    table = KeyedTable(spark, out_dir, ["k"], merge={"n": "sum(n)"})
    table.upsert(
        spark.range(5_000).selectExpr("id AS k", "md5(string(id)) AS v", "1L AS n")
    )
    (base_version,) = Path(out_dir, "versions").iterdir()
    for tag in (1, 2, 2, 3, 4):
        table.upsert(
            values(spark, (0, [None, "x"][tag % 2])).withColumn("n", lit(1)), tag
        )
    assert (
        rows(table.read().filter("k = 0")) == [(0, None, 5)]
        and table.read().count() == 5_000
    )
    assert len(table.superseded()) == 3 and str(base_version) not in table.superseded()


def test_keyed_table_accepts_empty_initial_upserts(spark, out_dir):
    table = KeyedTable(spark, out_dir, ["k"])
    table.upsert(values(spark))
    table.upsert(values(spark))
    assert rows(table.read()) == []
    table.upsert(values(spark, (1, "a")))
    assert rows(table.read()) == [(1, "a")]


def test_failure_before_manifest_commit_leaves_table_unchanged(
    spark, out_dir, monkeypatch
):
    table = KeyedTable(spark, out_dir, ["k"])
    table.upsert(values(spark, (1, "kept"), (2, "old")))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "publish_text", lambda *_: 1 / 0)
        table.upsert(values(spark, (2, "new")), tag=1)
    assert rows(table.read(), "k") == [(1, "kept"), (2, "old")]
    table.upsert(values(spark, (2, "new")), tag=1)
    table.upsert(values(spark, (3, "later")))
    assert rows(table.read(), "k") == [(1, "kept"), (2, "new"), (3, "later")]


def test_retried_and_replayed_batches_match_full_rollup(
    spark, odd_dir, out_dir, monkeypatch
):
    tables = read_tables(spark, odd_dir, ["bureau", "bureau_balance"])
    first_batch, second_batch = (
        [
            table.filter(f"(day(reported_at) <=> 8) = {is_first_batch}")
            for table in tables
        ]
        for is_first_batch in (True, False)
    )
    store = BureauFeatureStore(spark, out_dir)
    store.apply(0, *first_batch)
    # Inject a failure after the batch's monthly balances are written but before its features are.
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "read", lambda *_: 1 / 0)
        store.apply(1, *second_batch)
    store.apply(1, *second_batch)
    store.apply(1, *second_batch)
    store.apply(0, *first_batch)
    features_df = store.features.read().drop("last_delivery")
    assert_tables_equal(features_df, run_sql(odd_dir, APPLICANT_BUREAU_ROLLUP))


def test_balance_is_counted_once_loan_arrives_and_updates_only_its_applicant(
    spark, out_dir
):
    def make_batch(loan_keys, balance_loan_ids):
        bureau_schema = "sk_id_bureau long, sk_id_curr long, credit_active string, amt_credit_sum double"
        balance_schema = "sk_id_bureau long, months_balance long, status string"
        return (
            local_table(
                spark, [(*ids, "Active", 1.0) for ids in loan_keys], bureau_schema
            ),
            local_table(
                spark,
                [(loan_id, -1, "C") for loan_id in balance_loan_ids],
                balance_schema,
            ),
        )

    store = BureauFeatureStore(spark, out_dir)
    store.apply(0, *make_batch([(1, 10), (2, 20)], [3]))
    store.apply(1, *make_batch([(3, 30)], []))
    store.apply(2, *make_batch([], [2, 2]))
    features_df = store.features.read().select(
        "sk_id_curr", "bureau_balance_count", "last_delivery"
    )
    assert rows(features_df, "sk_id_curr") == [(10, 0, 0), (20, 2, 2), (30, 1, 1)]
