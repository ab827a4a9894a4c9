import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc, desc, spark_partition_id

from riskloom.operators import quantiles
from riskloom.operators.quantiles import (
    column_statistics,
    linear_quantile,
    nearest_quantile,
    nearest_rank,
)
from riskloom.operators.ranking import rank_rows, running_totals
from riskloom.operators.splits import holdout_split, stratified_fold
from riskloom.sources.tables import local_table
from tests.helpers import assert_tables_equal, rows


def test_running_totals_match_window_function_with_skewed_and_null_keys(spark):
    df = spark.range(9_000).selectExpr(
        "IF(id % 3 = 0, 7, nullif(id % 40, 1)) AS g",
        "xxhash64(id) AS o",
        "id % 11 - 3 AS v",
    )
    window = Window.partitionBy("g")
    running_total = F.sum("v").over(window.orderBy(desc("o")))
    group_total = F.sum("v").over(window)
    expected_df = df.withColumns({"v_through": running_total, "v_total": group_total})
    assert_tables_equal(running_totals(df, ["g"], [desc("o")], ["v"]), expected_df)


def test_ranking_distributes_single_group_of_near_equal_values_across_partitions(spark):
    df = spark.range(40_000).selectExpr("id", "0.5 + id * 1e-15 AS score")
    ranked_df = rank_rows(df, [], [asc("score")])
    ranked_pdf = ranked_df.withColumn("task", spark_partition_id()).toPandas()
    assert (ranked_pdf["rank"] == ranked_pdf["id"] + 1).all() and set(
        ranked_pdf["group_rows"]
    ) == {40_000}
    assert ranked_pdf["task"].value_counts().max() < 10_000


@pytest.mark.parametrize("count", [1, 2, 21, 30, 2_000])
def test_exact_quantiles_match_numpy_reference(spark, count):
    values = np.sort(np.random.default_rng(count).normal(size=count).round(2))
    records = [(value,) for value in [*values.tolist(), None, math.nan]]
    stats = column_statistics(
        local_table(spark, records, "x double"),
        ["x"],
        list(map(nearest_rank, (0.0, 0.025, 0.25, 0.5, 0.75, 0.975, 1.0))),
        nearest=array(*map(nearest_quantile, (0.0, 0.025, 0.975, 1.0))),
        linear=array(*map(linear_quantile, (0.25, 0.5, 0.75))),
    )["x"]
    assert (stats.value_count, stats.null_count) == (count, 2)
    assert stats.nearest == [
        values[((count - 1) * n + 20) // 40] for n in (0, 1, 39, 40)
    ]
    assert stats.linear == pytest.approx(np.quantile(values, [0.25, 0.5, 0.75]))


@pytest.mark.parametrize(
    "sketch_size", [quantiles.SKETCH_SIZE, 8], ids=["usual", "too coarse"]
)
def test_quantiles_rank_only_within_sketch_bounds_and_retry_on_miss(
    spark, monkeypatch, sketch_size
):
    ranked_row_counts = []

    def running_totals_spy(df, *args):
        ranked_row_counts.append(df.count())
        return running_totals(df, *args)

    monkeypatch.setattr(quantiles, "running_totals", running_totals_spy)
    monkeypatch.setattr(quantiles, "SKETCH_SIZE", sketch_size)
    df = spark.range(100_000).selectExpr(
        "sin(id) AS spread", "IF(id % 3 = 0, sin(id), 0) AS tied"
    )
    actual = quantiles.quartiles(df, df.columns)
    input_pdf = df.toPandas()
    for name, row in actual.items():
        expected = input_pdf[name].quantile([0.25, 0.5, 0.75]).tolist()
        assert [row.q1, row.median, row.q3] == pytest.approx(expected, rel=1e-12)
    assert ranked_row_counts[0] < 4_000 and (len(ranked_row_counts) > 1) == (
        sketch_size == 8
    )


@pytest.mark.parametrize("count", [0, 1, 11, 30_000])
def test_holdout_is_first_20_percent_in_hash_order(spark, count):
    df = spark.range(-5, count - 5, 1, 3)
    sorted_ids = sorted(
        range(-5, count - 5), key=lambda i: hashlib.md5(f"42:{i}".encode()).digest()
    )
    valid_df = df.where(holdout_split(df, "id") == "valid")
    assert {row.id for row in valid_df.collect()} == set(
        sorted_ids[: math.ceil(count / 5)]
    )


def test_rows_with_same_key_stay_in_same_split(spark):
    df = spark.range(300).selectExpr("id % 3 AS k")
    assert (
        df.select("k", holdout_split(df, "k", valid_share=0.5)).distinct().count() == 3
    )


@pytest.mark.parametrize("folds, count", [(2, 2), (2, 14), (2, 20_014), (5, 103)])
def test_stratified_folds_are_balanced_per_class_and_overall(spark, folds, count):
    df = spark.range(count).selectExpr("id", "int(id % 5 = 0) AS y")
    assignments = rows(
        df.withColumn("fold", stratified_fold(df, "id", "y", folds)), "id"
    )
    for classes in ({0}, {1}, {0, 1}):
        fold_sizes = Counter(fold for _, y, fold in assignments if y in classes)
        assert np.ptp([fold_sizes[fold] for fold in range(folds)]) <= 1

    shuffled_df = df.repartition(7)
    reassigned_df = shuffled_df.withColumn(
        "fold", stratified_fold(shuffled_df, "id", "y", folds)
    )
    assert rows(reassigned_df, "id") == assignments
