import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from riskloom.operators import cleaning, distributions, profile
from riskloom.operators.encoding import Vocabulary
from riskloom.operators.preprocessor import Preprocessor
from riskloom.plans.cleaning import drop_sparse_columns
from riskloom.plans.layout import SPLITS
from riskloom.plans.matrices import prepare_with_null_levels
from riskloom.sources.tables import local_table, read_table
from tests.helpers import matrix_to_arrays, assert_tables_equal, rows

KEYS = ("sk_id_curr", "target")


def column(spark, values, dtype="bigint"):
    return local_table(spark, enumerate(values), f"id int, x {dtype}")


def apply_and_collect(df, steps):
    return [x for _, x in rows(cleaning.apply_steps(df, steps), "id")]


def test_clipping_uses_observed_values_as_bounds_and_preserves_nulls(spark):
    clip_steps = cleaning.fit_clips(column(spark, range(1, 31)), ["x"])
    assert apply_and_collect(column(spark, [None, 1, 15, 30]), clip_steps) == [
        None,
        2,
        15,
        29,
    ]


def test_mean_imputation_of_integer_column_is_not_rounded(spark):
    df = column(spark, [1, 2, None])
    assert apply_and_collect(df, cleaning.fit_mean_fills(df, ["x"])) == [1.0, 2.0, 1.5]


def test_mean_imputation_treats_nan_as_missing(spark):
    df = column(spark, [1.0, 3.0, math.nan], "double")
    assert apply_and_collect(df, cleaning.fit_mean_fills(df, ["x"])) == [1.0, 3.0, 2.0]


@pytest.mark.parametrize(
    "values, scaled",
    [
        ([1, 2, 3, 4, 5, 6], [-1, -0.6, -0.2, 0.2, 0.6, 1]),
        ([0, 0, 0, 0, 0, 1], [0, 0, 0, 0, 0, 1]),
    ],
    ids=["spread", "rare flag"],
)
def test_robust_scaling(spark, values, scaled):
    df = column(spark, values)
    assert apply_and_collect(df, cleaning.fit_scales(df, ["x"])) == pytest.approx(
        scaled
    )


def test_column_is_dropped_only_strictly_above_missing_threshold(spark):
    df = spark.range(20).selectExpr(
        "IF(id < 13, NULL, 1) AS at", "IF(id < 14, NULL, 1) AS above"
    )
    assert cleaning.sparse_columns(df) == ["above"]
    assert Preprocessor.fit(df).columns == ["at"]


def test_saved_features_exclude_sparse_columns_and_label(spark, odd_dir, out_dir):
    decisions = drop_sparse_columns(spark, odd_dir, out_dir).collect()
    dropped = [row.column_name for row in decisions if row.dropped]
    train_df, test_df = (
        read_table(spark, odd_dir, f"application_{split}")
        for split in ("train", "test")
    )
    assert_tables_equal(
        spark.read.parquet(f"{out_dir}/features/train"),
        train_df.drop("target", *dropped),
    )
    assert_tables_equal(
        spark.read.parquet(f"{out_dir}/features/test"), test_df.drop(*dropped)
    )
    assert_tables_equal(spark.read.parquet(f"{out_dir}/labels"), train_df.select(*KEYS))


@pytest.mark.parametrize("max_inline", [256, 1], ids=["inline", "joined"])
def test_null_and_unseen_levels_encode_as_all_zeros(spark, max_inline):
    vocabulary = Vocabulary.fit(column(spark, "bab", "string"), ["x"], max_inline)
    encoded_df = vocabulary.indicators(
        column(spark, ["a", "b", "z", None], "string"), "id"
    )
    assert [row[-1] for row in rows(encoded_df, "id", "level_index")] == [
        1,
        0,
        0,
        1,
        0,
        0,
        0,
        0,
    ]


def test_preprocessor_matches_sequential_clip_impute_and_scale(spark):
    rng = np.random.default_rng(3)
    raw = (rng.standard_cauchy((41, 60)) * rng.choice([0.2, 1, 50], 60)).round()
    raw[1:][rng.random((40, 60)) < np.linspace(0, 1, 60)] = np.nan
    schema = "id int, " + ", ".join(f"x{i} double" for i in range(60))
    df = local_table(spark, [(i, *row) for i, row in enumerate(raw.tolist())], schema)

    expected = []
    for values in raw.T:
        observed = np.sort(values[~np.isnan(values)])
        clipped = np.clip(
            values, *(observed[((len(observed) - 1) * n + 20) // 40] for n in (1, 39))
        )
        imputed = np.nan_to_num(clipped, nan=np.nanmean(clipped))
        q1, median, q3 = np.quantile(imputed, [0.25, 0.5, 0.75])
        expected.append((imputed - median) / (q3 - q1 or 1))
    preprocessor = Preprocessor.fit(df, ["id"], max_missing_pct=100)
    x, _ = matrix_to_arrays(preprocessor.transform(df, ["id"], clip=True), "id", "id")
    np.testing.assert_allclose(x.T, expected, atol=1e-9)


def test_join_encoding_matches_inline_encoding_after_save_and_load(
    spark, odd_dir, out_dir
):
    train_df, test_df = (
        read_table(spark, odd_dir, f"application_{split}")
        for split in ("train", "test")
    )
    inline = Preprocessor.fit(train_df, KEYS, max_inline_levels=900)
    Preprocessor.fit(train_df, KEYS, max_inline_levels=2).save(spark, out_dir)
    joined = Preprocessor.load(spark, out_dir)
    assert (
        inline.vocabulary.joined_levels is None
        and joined.vocabulary.joined_levels is not None
    )
    assert_tables_equal(joined.catalog(spark), inline.catalog(spark))
    assert_tables_equal(
        *(
            fitted.cells(fitted.transform(test_df, KEYS[:1]))
            for fitted in (joined, inline)
        )
    )


@pytest.mark.parametrize("max_inline", [256, 1], ids=["inline", "joined"])
def test_null_is_encoded_as_last_level_only_if_seen_in_training(
    spark, max_inline, out_dir
):
    schema = "id int, a string, b string"
    train_df = local_table(spark, [(1, "x", "p"), (2, "", "q"), (3, None, "q")], schema)
    test_df = local_table(spark, [(1, None, None), (2, "", "p"), (3, "z", "q")], schema)
    fitted = Preprocessor.fit(
        train_df, ["id"], max_inline_levels=max_inline, null_levels=True
    )
    fitted.save(spark, out_dir)
    loaded = Preprocessor.load(spark, out_dir)
    feature_names = [row[1] for row in rows(loaded.catalog(spark), "feature_index")]
    x, _ = matrix_to_arrays(loaded.transform(test_df, ["id"]), "id", "id")
    assert feature_names == ["a_", "a_x", "a", "b_p", "b_q"]
    assert x.tolist() == [[0, 0, 1, 0, 0], [1, 0, 0, 1, 0], [0, 0, 0, 0, 1]]


def test_matrices_include_null_levels_and_latest_lender(spark, data_dir, out_dir):
    cells_df = prepare_with_null_levels(spark, data_dir, out_dir)
    splits = {name: pd.read_parquet(f"{out_dir}/splits/{name}") for name in SPLITS}
    train = splits["train"]
    loans = pd.read_parquet(f"{data_dir}/bureau.parquet")
    complete_loans = loans.dropna(subset=["lender", "days_credit"])
    sorted_loans = complete_loans.sort_values(
        ["days_credit", "lender"], ascending=[False, True]
    )
    latest_lenders = sorted_loans.groupby("sk_id_curr").lender.first().to_dict()
    assert train.iloc[:, -1].tolist() == list(map(latest_lenders.get, train.sk_id_curr))

    features = train.drop(columns=list(KEYS)).loc[
        :, lambda pdf: 100 * pdf.isna().sum() <= 65 * len(pdf)
    ]
    categorical_columns = features.select_dtypes("object").columns
    levels = [
        (name, level)
        for name in categorical_columns
        for level in sorted(
            set(features[name]), key=lambda level: (level is None, level)
        )
    ]
    index = {
        level: i
        for i, level in enumerate(levels, features.shape[1] - len(categorical_columns))
    }
    n_features = max(index.values()) + 1
    expected = {
        (
            split,
            key,
            name,
            index.get((name, value)),
            value if (name, value) in index else None,
            n_features,
        )
        for split, table in splits.items()
        for name in categorical_columns
        for key, value in zip(table.sk_id_curr, table[name])
    }
    assert Counter(rows(cells_df)) == Counter(expected)


def test_transform_raises_if_fitted_column_is_missing(spark):
    df = column(spark, [1, 2])
    with pytest.raises(ValueError, match="lacks the columns x"):
        Preprocessor.fit(df, ["id"]).transform(df.drop("x"), ["id"])


def test_duplicate_count_includes_all_occurrences_in_narrow_and_wide_tables(spark):
    narrow_df = local_table(spark, [(None,)] * 3 + [("",)], "x string")
    wide_df = narrow_df.selectExpr(
        *[f"x AS x{i}" for i in range(profile.WIDE_TABLE_COLUMNS)]
    )
    assert (
        rows(profile.duplicates(narrow_df))
        == rows(profile.duplicates(wide_df))
        == [(4, 3, 75.0)]
    )


def test_profiling_empty_table_returns_one_row_per_column(spark):
    df = local_table(spark, [], "x double, t string")
    summary = rows(distributions.describe(df), "column_name")
    assert summary == [(name, 0, 0, *[None] * 10) for name in "tx"]
    assert rows(distributions.box_stats(df, ["x"])) == [("x", *[None] * 5, 0, 0)]
    assert rows(distributions.histograms(df, ["x"])) == []
    assert rows(profile.missing_profile(df)) == [(c, 0, None, None, 0) for c in "xt"]
    assert rows(profile.duplicates(df)) == [(0, 0, None)]
