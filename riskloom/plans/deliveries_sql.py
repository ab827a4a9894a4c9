"""DuckDB SQL for schema inference, validation and loading of delivered CSV lines."""

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

_RECORDS = f"""(
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(?:{_FIELD_PATTERN},)+') THEN [
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), nullif(field, ''))
        FOR field IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1)] END AS fields
    FROM bureau_csv_lines)"""

_DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def _parse_bigint(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def _parse_double(expr: str) -> str:
    cast_expr = f"TRY_CAST({expr} AS DOUBLE)"
    is_valid = (
        f"regexp_full_match({expr}, '{_DECIMAL_PATTERN}') AND isfinite({cast_expr})"
    )
    return f"CASE WHEN {is_valid} THEN {cast_expr} END"


INFERRED_SCHEMAS = f"""
    WITH cells AS (
        SELECT file_name, line_no, len(fields) AS width, unnest(fields) AS text,
            generate_subscripts(fields, 1)::INTEGER AS column_no
        FROM {_RECORDS})
    SELECT file_name, column_no, column_name,
        CASE WHEN count(text) = 0 THEN 'string'
            WHEN count({_parse_bigint("text")}) = count(text) THEN 'bigint'
            WHEN bool_and(regexp_full_match(text, '{_DECIMAL_PATTERN}')) THEN 'double'
            ELSE 'string' END AS dtype,
        count(text) AS value_count, count(line_no) - count(text) AS null_count
    FROM (SELECT file_name, width, column_no, text AS column_name FROM cells WHERE line_no = 1)
    LEFT JOIN (SELECT * FROM cells WHERE line_no <> 1) USING (file_name, width, column_no)
    GROUP BY file_name, column_no, column_name
"""

CHECKED_LINES = f"""
    WITH parsed AS (
        SELECT line_id, fields, {_parse_bigint("fields[1]")} AS sk_id_bureau,
            {_parse_bigint("fields[2]")} AS sk_id_curr, fields[3] AS lender, fields[4] AS credit_active,
            {_parse_bigint("fields[5]")} AS days_credit, {_parse_double("fields[6]")} AS amt_credit_sum,
            CASE WHEN len(fields) IS DISTINCT FROM 6 THEN 'bad_shape'
                WHEN list_count([fields[1], fields[2], fields[5], fields[6]])
                    > list_count([sk_id_bureau, sk_id_curr, days_credit, amt_credit_sum])
                THEN 'bad_number'
                WHEN sk_id_bureau IS NULL OR sk_id_curr IS NULL THEN 'missing_key'
                ELSE 'ok' END AS verdict
        FROM {_RECORDS} WHERE line_no <> 1)
    SELECT * FROM (SELECT line_id, verdict FROM parsed)
    LEFT JOIN (SELECT * EXCLUDE (fields, verdict) FROM parsed WHERE verdict = 'ok') USING (line_id)
"""

LINES_PER_FILE = f"""
    SELECT file_name, count(*) FILTER (verdict = 'ok') AS ok_lines,
        count(*) FILTER (verdict = 'bad_shape') AS bad_shape_lines,
        count(*) FILTER (verdict = 'bad_number') AS bad_number_lines,
        count(*) FILTER (verdict = 'missing_key') AS missing_key_lines,
        coalesce(sum(amt_credit_sum), 0) AS loaded_amount
    FROM ({CHECKED_LINES}) JOIN bureau_csv_lines USING (line_id) GROUP BY file_name
"""
