"""DuckDB SQL queries for scoring applications with the saved models."""

from riskloom.plans.history_sql import (
    APPLICANT_BUREAU_ROLLUP,
    APPLICANT_PREVIOUS_ROLLUP,
)
from riskloom.plans.profiling_sql import cells

_DECISION = "1 / (1 + exp(-margin)) AS probability, (margin > 1e-9)::BIGINT AS target"

TERM_INPUTS = f"""(
    SELECT term.*, CASE WHEN feature IS NULL THEN 1
        WHEN category IS NULL THEN coalesce(number, fill_value)
        WHEN dtype = 'string' AND text = category THEN 1 ELSE 0 END AS input_value
    FROM (
        SELECT sk_id_curr, unnest((SELECT list(t) FROM saved_linear_terms t), recursive := true)
        FROM application_test) AS term
    LEFT JOIN {cells("application_test")} AS cell
        ON cell.sk_id_curr = term.sk_id_curr AND cell.column_name = term.feature)"""

LINEAR_SCORES = f"""
    SELECT sk_id_curr, coalesce(fsum(weight * input_value), 0) AS margin, {_DECISION}
    FROM application_test LEFT JOIN {TERM_INPUTS} USING (sk_id_curr) GROUP BY sk_id_curr
"""

TREE_SCORES = f"""
    WITH RECURSIVE cell AS MATERIALIZED {cells("application_test")},
    walk AS (
        SELECT sk_id_curr,
            unnest((SELECT list(n) FROM saved_tree_nodes n WHERE slot = 1), recursive := true)
        FROM application_test
        UNION ALL
        SELECT walk.sk_id_curr, child.*
        FROM walk
        LEFT JOIN cell ON cell.sk_id_curr = walk.sk_id_curr AND cell.column_name = walk.feature
        JOIN saved_tree_nodes AS child ON child.tree_no = walk.tree_no AND child.slot
            = 2 * walk.slot + if(coalesce(number <= walk.threshold, walk.missing_left), 0, 1)
        WHERE walk.feature IS NOT NULL AND walk.threshold IS NOT NULL),
    ends AS (SELECT sk_id_curr, tree_no, arg_max(node_value, slot) AS added FROM walk GROUP BY ALL)
    SELECT sk_id_curr, coalesce(fsum(added), 0) AS margin, {_DECISION}
    FROM application_test LEFT JOIN ends USING (sk_id_curr) GROUP BY sk_id_curr
"""

HIGH_RISK_APPLICANTS = f"""
    SELECT sk_id_curr, row_number() OVER (ORDER BY round(margin, 8) DESC, sk_id_curr) AS risk_rank,
        probability, amt_credit, active_loans, name_contract_status_refused AS refused_applications
    FROM ({TREE_SCORES}) JOIN application_test USING (sk_id_curr)
    LEFT JOIN ({APPLICANT_BUREAU_ROLLUP}) USING (sk_id_curr)
    LEFT JOIN ({APPLICANT_PREVIOUS_ROLLUP}) USING (sk_id_curr)
    QUALIFY risk_rank <= (count(*) OVER () + 19) // 20
"""
