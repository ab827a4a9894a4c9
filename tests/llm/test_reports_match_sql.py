import re

import pytest

from riskloom.llm import reports, reports_sql
from tests.helpers import assert_tables_equal, run_sql


@pytest.mark.parametrize(
    "report, sql",
    [
        (reports.warc_round_trip, reports_sql.ARCHIVED_PAGES),
        (reports.benchmark_overlap, reports_sql.BENCHMARK_OVERLAP),
        (reports.repeated_line_removal, reports_sql.KEPT_LINES),
    ],
    ids=["archives", "benchmark", "lines"],
)
def test_report_matches_reference_sql(spark, data_dir, report, sql):
    assert_tables_equal(report(spark, data_dir), run_sql(data_dir, sql))


def test_rendered_conversations_match_reference_sql_without_python_udfs(
    spark, data_dir
):
    rendered_df = reports.maximal_conversations(spark, data_dir)
    assert not re.search(
        "Python|Arrow|Pandas", rendered_df._jdf.queryExecution().toString()
    )
    expected = run_sql(data_dir, reports_sql.MAXIMAL_CONVERSATIONS)
    assert_tables_equal(rendered_df.drop("trained_spans"), expected)
