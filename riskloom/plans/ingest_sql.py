"""DuckDB SQL queries for the holdout split and the enriched applications."""

from riskloom.plans.history_sql import (
    APPLICANT_BUREAU_ROLLUP,
    APPLICANT_PREVIOUS_ROLLUP,
)

LABELLED_WITH_SPLIT = """
    SELECT CASE
        WHEN row_number() OVER (ORDER BY md5('42:' || sk_id_curr), sk_id_curr)
            <= (count(*) OVER () + 4) // 5
        THEN 'valid' ELSE 'train' END AS split, *
    FROM application_train
"""

_APPLICATIONS_AND_HISTORY = f"""
    ({LABELLED_WITH_SPLIT} UNION ALL BY NAME SELECT 'test' AS split, * FROM application_test)
    LEFT JOIN ({APPLICANT_BUREAU_ROLLUP}) AS outside USING (sk_id_curr)
    LEFT JOIN ({APPLICANT_PREVIOUS_ROLLUP}) AS earlier USING (sk_id_curr)
"""

ENRICHED_APPLICATIONS = f"SELECT * FROM {_APPLICATIONS_AND_HISTORY}"

APPLICANT_FEATURES = f"""
    SELECT split, sk_id_curr, target, outside.* EXCLUDE (sk_id_curr), earlier.* EXCLUDE (sk_id_curr)
    FROM {_APPLICATIONS_AND_HISTORY}
"""

NEW_APPLICANT_FEATURES = f"""
    SELECT * EXCLUDE (split, target) FROM ({APPLICANT_FEATURES}) WHERE split = 'test'
"""
