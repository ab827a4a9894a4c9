"""DuckDB SQL for the weekly null counts of the bureau table."""

from riskloom.plans.profiling_sql import cells

WEEKLY_BUREAU_GAPS = f"""
    SELECT reported_at::DATE - dayofweek(reported_at)::INTEGER AS week_start, column_name,
        count(*) AS row_count, count(*) - count(text) AS missing_count,
        100 * missing_count / row_count AS missing_pct
    FROM {cells("bureau", "reported_at")}
    WHERE reported_at IS NOT NULL AND column_name <> 'reported_at'
    GROUP BY week_start, column_name
"""
