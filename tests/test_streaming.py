"""Streaming recovery tests: each query restarts after a batch is written but not committed."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from riskloom.plans import deliveries_sql, history_sql, ingest_sql
from riskloom.plans.history import (
    HISTORY_COLUMNS,
    LOAN_FEATURES,
    PREVIOUS_FEATURES,
    HistoryTables,
)
from riskloom.plans.layout import APPLICANT_KEY, LOAN_KEY, read_new_applications
from riskloom.sources.tables import read_table
from riskloom.streaming.applications import ApplicationEnricher
from riskloom.streaming.loans import LoanLoader
from riskloom.streaming.queries import read_parquet_stream
from riskloom.streaming.rollups import StreamingRollup, WeeklyNullCounts
from riskloom.streaming.rollups_sql import WEEKLY_BUREAU_GAPS
from tests.helpers import assert_tables_equal, run_sql, settings


@pytest.fixture
def stream(spark, odd_dir, tmp_path):
    def run_with_restart(job, table_name):
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        stream_df = read_parquet_stream(
            spark, str(input_dir), read_table(spark, odd_dir, table_name).schema, 1
        )
        chunk_size = len(table) // 3

        pq.write_table(table[2 * chunk_size :], input_dir / "1.parquet")
        pq.write_table(table[chunk_size : 2 * chunk_size], input_dir / "2.parquet")
        job.start(stream_df).awaitTermination()
        for commit_file in ("1", ".1.crc"):
            Path(job.out_dir, "progress", "commits", commit_file).unlink()

        pq.write_table(table[:chunk_size], input_dir / "3.parquet")
        restarted_query = job.start(stream_df)
        restarted_query.awaitTermination()
        assert [progress.batchId for progress in restarted_query.recentProgress] == [
            1,
            2,
        ]
        return job.read(spark)

    return run_with_restart


def test_loan_balance_rollup_matches_sql(stream, odd_dir, out_dir):
    result_df = stream(
        StreamingRollup(out_dir, LOAN_KEY, LOAN_FEATURES), "bureau_balance"
    )
    assert_tables_equal(result_df, run_sql(odd_dir, history_sql.LOAN_BALANCE_ROLLUP))


def test_previous_application_rollup_matches_sql(stream, odd_dir, out_dir):
    result_df = stream(
        StreamingRollup(out_dir, APPLICANT_KEY, PREVIOUS_FEATURES),
        "previous_application",
    )
    assert_tables_equal(
        result_df, run_sql(odd_dir, history_sql.APPLICANT_PREVIOUS_ROLLUP)
    )


def test_weekly_null_counts_ignore_session_time_zone(spark, stream, odd_dir, out_dir):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        result_df = stream(WeeklyNullCounts(out_dir, "reported_at"), "bureau")
    assert_tables_equal(result_df, run_sql(odd_dir, WEEKLY_BUREAU_GAPS))


def test_loan_loader_line_counts_match_sql(stream, odd_dir, out_dir):
    result_df = stream(LoanLoader(out_dir), "bureau_csv_lines")
    assert_tables_equal(result_df, run_sql(odd_dir, deliveries_sql.LINES_PER_FILE))


def test_application_enrichment_aggregates_history_once(
    spark, stream, odd_dir, out_dir
):
    history = Mock(wraps=HistoryTables.read(spark, odd_dir))
    result_df = stream(ApplicationEnricher(out_dir, history), "application_test")
    history.features.assert_called_once()
    features_df = result_df.select(APPLICANT_KEY, *HISTORY_COLUMNS)
    assert_tables_equal(
        features_df, run_sql(odd_dir, ingest_sql.NEW_APPLICANT_FEATURES)
    )
    assert_tables_equal(
        result_df.drop(*HISTORY_COLUMNS), read_new_applications(spark, odd_dir)
    )
