"""DuckDB SQL for the preprocessing steps."""

from riskloom.plans.ingest_sql import LABELLED_WITH_SPLIT
from riskloom.plans.profiling_sql import (
    IS_NUMERIC_FEATURE,
    QUARTILES,
    TRAIN_CELLS,
    TRAIN_NUMERIC_CELLS,
    cells,
    nearest,
)

_ALL_APPLICATIONS = """(
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME SELECT 'test' AS split, * FROM application_test)"""
_BOUNDS = f"{nearest('0.025')} AS lower_bound, {nearest('0.975')} AS upper_bound"
_CLIPPED = """CASE WHEN number < lower_bound THEN lower_bound
    WHEN number > upper_bound THEN upper_bound ELSE number END"""


def _fit_ctes(table: str) -> str:
    """Build CTEs that unpivot `table` and fit preprocessing statistics on its training rows."""
    return f"""
        all_cells AS {cells(table, "split, sk_id_curr, target")},
        numbers AS (SELECT * FROM all_cells WHERE {IS_NUMERIC_FEATURE}),
        texts AS (SELECT * FROM all_cells WHERE dtype = 'string' AND column_name <> 'split'),
        bounds AS (
            SELECT column_name, {_BOUNDS} FROM numbers WHERE split = 'train' GROUP BY column_name),
        means AS (
            SELECT column_name, lower_bound, upper_bound, favg({_CLIPPED}) AS fill_value
            FROM numbers JOIN bounds USING (column_name) WHERE split = 'train' GROUP BY ALL),
        levels AS (
            SELECT column_name, text AS category,
                (row_number() OVER (PARTITION BY column_name ORDER BY text) - 1)::INTEGER
                    AS level_index,
                row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, text) = 1
                    AS is_fill
            FROM texts WHERE split = 'train' AND text IS NOT NULL GROUP BY column_name, text),
        modes AS (SELECT column_name, category AS commonest FROM levels WHERE is_fill)"""


def preprocessing_ctes(table: str) -> str:
    """Build all preprocessing CTEs, including the feature ``catalog`` and encoded ``matrix``."""
    return f"""{_fit_ctes(table)},
        kept AS (
            SELECT column_name, column_no FROM all_cells WHERE split = 'train' GROUP BY ALL
            HAVING 100 * (count(*) - count(text)) <= 65 * count(*)),
        cleaned AS (
            SELECT split, sk_id_curr, target, column_name,
                coalesce(if(split = 'train', {_CLIPPED}, number), fill_value) AS number
            FROM numbers JOIN means USING (column_name)),
        scales AS (
            SELECT column_name, median AS center, if(q3 = q1, 1, q3 - q1) AS scale
            FROM (SELECT column_name, {QUARTILES} FROM cleaned WHERE split = 'train' GROUP BY ALL)),
        catalog AS (
            SELECT (row_number() OVER (ORDER BY category IS NOT NULL, column_no, category) - 1)::INT
                    AS feature_index,
                column_name || coalesce('_' || category, '') AS feature_name, column_name,
                category, is_fill, lower_bound, upper_bound, fill_value, center, scale
            FROM (FROM means JOIN scales USING (column_name) UNION ALL BY NAME FROM levels)
            JOIN kept USING (column_name)),
        filled AS (
            SELECT split, sk_id_curr, target, column_name, coalesce(text, commonest) AS category
            FROM texts JOIN modes USING (column_name) JOIN kept USING (column_name)),
        matrix AS (
            SELECT split, sk_id_curr, target, column_name, feature_index,
                (number - center) / scale AS value
            FROM cleaned JOIN catalog USING (column_name)
            UNION ALL
            SELECT split, sk_id_curr, target, column_name, feature_index,
                if(feature_index IS NULL, 0, 1)
            FROM filled LEFT JOIN catalog USING (column_name, category))"""


DROP_SPARSE_COLUMNS = f"""
    SELECT column_name,
        CASE WHEN column_name = 'sk_id_curr' THEN 'key' WHEN column_name = 'target' THEN 'label'
            WHEN dtype = 'string' THEN 'categorical' ELSE 'numeric' END AS role,
        100 * (count(*) - count(text)) / count(*) AS missing_pct,
        100 * (count(*) - count(text)) > 65 * count(*) AS dropped
    FROM {TRAIN_CELLS} GROUP BY column_name, dtype
"""

QUANTILE_BOUNDS = f"""
    WITH numbers AS {TRAIN_NUMERIC_CELLS}
    SELECT column_name, count(number) AS value_count, lower_bound, upper_bound,
        count(*) FILTER (number < lower_bound) AS below_count,
        count(*) FILTER (number > upper_bound) AS above_count
    FROM numbers JOIN (SELECT column_name, {_BOUNDS} FROM numbers GROUP BY column_name)
        USING (column_name)
    GROUP BY column_name, lower_bound, upper_bound
"""

WINSORIZE_TRAIN = f"""
    WITH {_fit_ctes(_ALL_APPLICATIONS)}
    SELECT sk_id_curr, column_name, {_CLIPPED} AS value, value IS DISTINCT FROM number AS clipped
    FROM numbers JOIN bounds USING (column_name) WHERE split = 'train'
"""

IMPUTE_NUMERIC_MEAN = f"""
    WITH {_fit_ctes(_ALL_APPLICATIONS)}
    SELECT split, sk_id_curr, column_name, coalesce(number, fill_value) AS value,
        number IS NULL AS was_missing
    FROM numbers LEFT JOIN means USING (column_name)
"""

IMPUTE_CATEGORY_MODE = f"""
    WITH {_fit_ctes(_ALL_APPLICATIONS)}
    SELECT split, sk_id_curr, column_name, coalesce(text, commonest) AS category,
        text IS NULL AS was_missing
    FROM texts LEFT JOIN modes USING (column_name)
"""

ROBUST_SCALE = f"""
    WITH {_fit_ctes(_ALL_APPLICATIONS)}
    SELECT split, sk_id_curr, column_name, (number - median) / if(q3 = q1, 1, q3 - q1) AS value
    FROM numbers
    LEFT JOIN (SELECT column_name, {QUARTILES} FROM numbers WHERE split = 'train' GROUP BY ALL)
        USING (column_name)
"""

ONE_HOT_ENCODE = f"""
    WITH {_fit_ctes(_ALL_APPLICATIONS)}
    SELECT sk_id_curr, column_name, level_index, category,
        (text IS NOT DISTINCT FROM category)::INTEGER AS indicator
    FROM texts JOIN levels USING (column_name) WHERE split = 'test'
"""

UNSEEN_CATEGORIES = f"""
    WITH {_fit_ctes(_ALL_APPLICATIONS)}
    SELECT column_name, category, count(*) AS row_count,
        100 * count(*) / (SELECT count(*) FROM application_test) AS pct
    FROM (SELECT column_name, text AS category FROM texts WHERE text IS NOT NULL)
    ANTI JOIN levels USING (column_name, category) GROUP BY column_name, category
"""

CLASS_WEIGHTS = """
    SELECT sk_id_curr, target,
        count(*) OVER () / (count(DISTINCT target) OVER () * count(*) OVER own) AS balanced_weight,
        if(target = 1, 11.39, 1)::DOUBLE AS fixed_weight,
        count(*) FILTER (target = 0) OVER () / count(*) OVER own AS ratio_weight
    FROM application_train WINDOW own AS (PARTITION BY target)
"""

ENCODED_NEW_APPLICATIONS = f"""
    WITH {preprocessing_ctes(_ALL_APPLICATIONS)}
    SELECT sk_id_curr, column_name, feature_index, value FROM matrix WHERE split = 'test'
"""

TRAIN_VALID_SPLIT = f"SELECT sk_id_curr, target, split FROM ({LABELLED_WITH_SPLIT})"
