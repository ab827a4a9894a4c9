"""DuckDB SQL queries for the profiling reports."""

from collections.abc import Callable

from riskloom.plans.layout import RAW_TABLES


def cells(table: str, id_cols: str = "sk_id_curr") -> str:
    """Build a subquery that unpivots `table` to one row per cell.

    It selects `id_cols`, ``column_name``, ``column_no``, ``dtype``, ``text`` and ``number``.
    """
    return f"""(
        WITH wide AS (SELECT * FROM {table})
        SELECT unnest(kept), column_name, column_no, dtype, cell[1] AS text,
            CASE WHEN dtype IN ('bigint', 'double') THEN cell[1]::DOUBLE END AS number
        FROM (
            UNPIVOT (SELECT struct_pack({id_cols}) AS kept, [COLUMNS(*)::VARCHAR] AS "\\0" FROM wide)
            ON COLUMNS(* EXCLUDE (kept)) INTO NAME column_name VALUE cell)
        JOIN {table_schema_sql(table)} USING (column_name))"""


def table_schema_sql(table: str) -> str:
    return f"""(
        SELECT column_name, (row_number() OVER ())::INTEGER AS column_no,
            replace(lower(column_type), 'varchar', 'string') AS dtype
        FROM (DESCRIBE SELECT * FROM {table}))"""


def nearest(quantile: str) -> str:
    """Build an aggregate expression for a quantile of ``number``, using nearest interpolation."""
    sorted_values = "list(number ORDER BY number) FILTER (number IS NOT NULL)"
    return (
        f"({sorted_values})[floor((count(number) - 1) * {quantile} + 0.5)::BIGINT + 1]"
    )


def decile_sql(partition_by: str) -> str:
    """Build a window expression for the rank-based decile (1-10) of ``number``, or 0 for null."""
    return f"""CASE WHEN number IS NULL THEN 0
        ELSE 10 * (rank() OVER (PARTITION BY {partition_by} ORDER BY number NULLS LAST) - 1)
            // count(number) OVER (PARTITION BY {partition_by}) + 1 END::INTEGER"""


def _union_over_raw_tables(build_query: Callable[[str], str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, * FROM ({build_query(table)})"
        for table in RAW_TABLES
    )


IS_NUMERIC_FEATURE = "dtype <> 'string' AND column_name NOT IN ('sk_id_curr', 'target')"
TRAIN_CELLS = cells("application_train", "sk_id_curr, target, ext_risk_2")
TRAIN_NUMERIC_CELLS = f"(SELECT * FROM {TRAIN_CELLS} WHERE {IS_NUMERIC_FEATURE})"
TRAIN_STRING_CELLS = f"(SELECT * FROM {TRAIN_CELLS} WHERE dtype = 'string')"

TABLE_SHAPES = _union_over_raw_tables(lambda table: f"""
        SELECT dtype, count(*)::INTEGER AS dtype_columns,
            (sum(count(*)) OVER ())::INTEGER AS column_count,
            (SELECT count(*) FROM {table}) AS row_count
        FROM {table_schema_sql(table)} GROUP BY dtype""")

DUPLICATE_ROWS = _union_over_raw_tables(lambda table: f"""
        SELECT coalesce(sum(copies), 0)::BIGINT AS row_count,
            coalesce(sum(copies) FILTER (copies > 1), 0)::BIGINT AS duplicate_count,
            100 * duplicate_count / nullif(row_count, 0) AS duplicate_pct
        FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL)""")

MISSING_PROFILE = _union_over_raw_tables(lambda table: f"""
        SELECT column_name, missing_count,
            100 * missing_count / nullif((SELECT count(*) FROM {table}), 0) AS missing_pct,
            CASE WHEN missing_count > 0
                THEN row_number() OVER (ORDER BY missing_count DESC, column_no)
            END::INTEGER AS missing_rank,
            (count(*) FILTER (missing_count > 0) OVER ())::INTEGER AS columns_affected
        FROM (
            UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {table})
            ON COLUMNS(*) INTO NAME column_name VALUE missing_count)
        JOIN {table_schema_sql(table)} USING (column_name)""")

PREVIEW_ROWS = f"""
    SELECT (dense_rank() OVER (ORDER BY sk_id_curr))::INTEGER AS row_no, column_name,
        number AS number_value, CASE WHEN dtype = 'string' THEN text END AS text_value
    FROM {TRAIN_CELLS} QUALIFY row_no <= 5
"""

DESCRIBE_COLUMNS = f"""
    SELECT column_name, count(text) AS value_count, count(*) - count(text) AS null_count,
        avg(number) AS mean, stddev_samp(number - lowest) AS std, min(number) AS min_value,
        {nearest("0.25")} AS q25, {nearest("0.5")} AS q50, {nearest("0.75")} AS q75,
        max(number) AS max_value, median(number) AS median,
        min(text) FILTER (dtype = 'string') AS min_text,
        max(text) FILTER (dtype = 'string') AS max_text
    FROM (SELECT *, min(number) OVER (PARTITION BY column_name) AS lowest FROM {TRAIN_CELLS})
    GROUP BY column_name
"""

CLASS_DISTRIBUTION = """
    SELECT target, CASE WHEN target = 1 THEN 'Default' ELSE 'Non-Default' END AS label,
        count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER () AS pct
    FROM application_train GROUP BY target
"""

NUMERIC_HISTOGRAMS = f"""
    WITH present AS (SELECT column_name, number FROM {TRAIN_NUMERIC_CELLS} WHERE number IS NOT NULL),
    spans AS (SELECT column_name, min(number) AS lo, max(number) AS hi FROM present GROUP BY ALL),
    bins AS (SELECT *, unnest(generate_series(1, if(hi > lo, 50, 1)))::INTEGER AS bin FROM spans),
    counts AS (
        SELECT column_name, count(*) AS row_count,
            if(hi > lo, least(50, floor(50 * (number - lo) / (hi - lo) + 1e-9) + 1), 1) AS bin
        FROM present JOIN spans USING (column_name) GROUP BY ALL)
    SELECT column_name, bins.bin, lo + (bin - 1) * (hi - lo) / 50 AS bin_low,
        lo + bin * (hi - lo) / 50 AS bin_high, coalesce(row_count, 0) AS row_count
    FROM bins LEFT JOIN counts USING (column_name, bin)
"""

TOP_CATEGORIES = f"""
    SELECT column_name,
        (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, text NULLS LAST))::INT
            AS value_rank,
        text AS category, count(*) AS row_count
    FROM {TRAIN_STRING_CELLS} GROUP BY column_name, text QUALIFY value_rank <= 10
"""

QUARTILES = """
    quantile_cont(number, 0.25) AS q1, quantile_cont(number, 0.5) AS median,
    quantile_cont(number, 0.75) AS q3
"""

_CELLS_WITH_OUTLIER_SIDE = f"""(
    WITH numbers AS {TRAIN_NUMERIC_CELLS}
    SELECT *, CASE WHEN number < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
        WHEN number > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high' END AS side
    FROM numbers JOIN (SELECT column_name, {QUARTILES} FROM numbers GROUP BY column_name)
        USING (column_name))"""

BOX_STATS = f"""
    SELECT column_name, q1, median, q3,
        min(number) FILTER (side IS NULL) AS whisker_low,
        max(number) FILTER (side IS NULL) AS whisker_high,
        count(*) FILTER (side = 'low') AS low_outliers,
        count(*) FILTER (side = 'high') AS high_outliers
    FROM {_CELLS_WITH_OUTLIER_SIDE} GROUP BY ALL
"""

BOX_OUTLIERS = f"""
    SELECT sk_id_curr, column_name, number AS value, side FROM {_CELLS_WITH_OUTLIER_SIDE} WHERE side IS NOT NULL
"""

COLUMN_OVERVIEW = f"""
    WITH counted AS (
        SELECT *, CASE WHEN column_name = 'target' THEN 'label'
                WHEN null_count > value_count THEN 'dropped'
                WHEN dtype = 'string' THEN 'categorical' ELSE 'numeric' END AS role,
            row_number() OVER (ORDER BY null_count DESC, column_no) AS place
        FROM ({DESCRIBE_COLUMNS}) JOIN {table_schema_sql("application_train")} USING (column_name)),
    chosen AS (
        SELECT column_name, mean, median, std, min_value, max_value FROM counted
        WHERE role = 'numeric' ORDER BY column_no LIMIT 6 OFFSET 2)
    SELECT column_name, column_no, if(value_count = 0, 'string', dtype) AS dtype,
        null_count AS missing_count, 100 * null_count / (null_count + value_count) AS missing_pct,
        CASE WHEN null_count > 0 AND place <= 10 THEN place END::INTEGER AS missing_rank,
        role, chosen.* EXCLUDE (column_name)
    FROM counted LEFT JOIN chosen USING (column_name)
"""
