from itertools import combinations

import numpy as np
import pandas as pd

from riskloom.operators.correlation import correlations
from riskloom.plans.evaluation import feature_correlations
from riskloom.plans.history import HISTORY_COLUMNS
from riskloom.plans.ingest_sql import ENRICHED_APPLICATIONS
from tests.helpers import rows, run_sql, settings


def assert_pairwise_correlations(result_df, input_pdf: pd.DataFrame):
    actual = sorted(rows(result_df))
    assert [row[:2] for row in actual] == list(combinations(sorted(input_pdf), 2))
    values = {name: input_pdf[name].to_numpy(float) for name in input_pdf}
    for a, b, count, correlation in actual:
        complete_pairs = np.vstack([values[a], values[b]])[
            :, ~np.isnan(values[a] + values[b])
        ]
        assert count == complete_pairs.shape[1]
        if count and np.ptp(complete_pairs, axis=1).all():
            assert (
                abs(correlation - np.corrcoef(complete_pairs)[0, 1]) < 1e-7
                and abs(correlation) <= 1
            )
        else:
            assert correlation is None


def test_correlations_handle_missing_values_constants_and_large_offsets(spark):
    x, noise = np.random.default_rng(0).normal(size=(2, 300))
    input_pdf = pd.DataFrame(
        {
            "x": x,
            "Twice": -2 * x,
            "far": 1e9 + x + noise,
            "low": np.where(x < 0, noise, np.nan),
            "high": np.where(x >= 0, noise, np.nan),
            "flat.where low": np.where(x < 0, 0.1, noise),
            "empty": np.nan,
        }
    )
    df = spark.createDataFrame(input_pdf).repartition(3)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        assert_pairwise_correlations(correlations(df, list(input_pdf)), input_pdf)
    assert_pairwise_correlations(
        correlations(df.limit(0), list(input_pdf)), input_pdf[:0]
    )


def test_correlation_report_covers_all_numeric_features(spark, data_dir):
    applications_pdf = run_sql(
        data_dir, f"{ENRICHED_APPLICATIONS} WHERE split <> 'test'"
    ).to_pandas()
    numeric_pdf = applications_pdf.select_dtypes("number").round(
        dict.fromkeys(HISTORY_COLUMNS, 4)
    )
    assert_pairwise_correlations(
        feature_correlations(spark, data_dir), numeric_pdf.drop(columns="sk_id_curr")
    )
