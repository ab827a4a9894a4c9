"""DuckDB SQL for feature attributions, reason codes and feature importance of the saved models."""

from riskloom.plans.profiling_sql import cells, decile_sql
from riskloom.plans.scoring_sql import TERM_INPUTS, TREE_SCORES

_TERM_CONTRIBUTIONS = f"""(
    SELECT *, weight * (input_value - mean_input) AS contribution,
        fsum(weight * mean_input) OVER (PARTITION BY sk_id_curr) AS base_value
    FROM (SELECT *, favg(input_value) OVER (PARTITION BY term_id) AS mean_input FROM {TERM_INPUTS})
    QUALIFY feature IS NOT NULL)"""

LINEAR_ATTRIBUTION = f"""
    SELECT sk_id_curr, term_id, input_value, contribution, base_value FROM {_TERM_CONTRIBUTIONS}
"""

REASON_CODES = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (
            PARTITION BY sk_id_curr ORDER BY round(abs(contribution), 9) DESC, term_id) AS place
        FROM {_TERM_CONTRIBUTIONS}),
    steps AS (
        SELECT sk_id_curr, least(place, 15)::INTEGER AS reason_rank,
            if(place < 15, term_id, NULL) AS term_id, if(place < 15, feature, NULL) AS feature,
            if(place < 15, category, NULL) AS category, sum(contribution) AS contribution,
            max(base_value) AS base_value
        FROM ranked GROUP BY 1, 2, 3, 4, 5)
    SELECT * EXCLUDE (base_value), base_value
        + sum(contribution) OVER (PARTITION BY sk_id_curr ORDER BY reason_rank) AS running_margin
    FROM steps
"""

_TREE_CONTRIBUTIONS = f"""(
    WITH RECURSIVE paths AS (
        SELECT tree_no, slot, node_value, feature IS NULL OR threshold IS NULL AS is_leaf,
            []::BIGINT[] AS steps
        FROM saved_tree_nodes WHERE slot = 1
        UNION ALL
        SELECT tree_no, slot, coalesce(child.node_value, parent_value),
            feature IS NULL OR threshold IS NULL, list_append(steps, slot)
        FROM (
            SELECT tree_no, unnest([2 * slot, 2 * slot + 1]) AS slot, node_value AS parent_value,
                steps
            FROM paths WHERE NOT is_leaf)
        LEFT JOIN saved_tree_nodes AS child USING (tree_no, slot)),
    tests AS (
        SELECT leaf, leaf_value, feature, threshold, missing_left, step = 2 * slot AS goes_left
        FROM (
            SELECT tree_no, [tree_no, slot] AS leaf, node_value AS leaf_value, unnest(steps) AS step
            FROM paths WHERE is_leaf) AS path
        JOIN saved_tree_nodes AS node ON node.tree_no = path.tree_no AND node.slot = step // 2),
    inputs AS (
        SELECT sk_id_curr, column_name AS feature, number
        FROM (
            SELECT sk_id_curr,
                unnest((SELECT list_distinct(list(feature)) FROM saved_tree_nodes)) AS column_name
            FROM application_test)
        LEFT JOIN {cells("application_test")} USING (sk_id_curr, column_name)),
    failures AS MATERIALIZED (
        SELECT sk_id_curr, leaf, leaf_value, list_sort(list_distinct(list(
            if(coalesce(number <= threshold, missing_left) = goes_left, NULL, feature)))) AS failed
        FROM inputs JOIN tests USING (feature) GROUP BY sk_id_curr, leaf, leaf_value),
    patterns AS (
        SELECT leaf, failed, len(failed) AS n,
            sum(leaf_value) / (SELECT count(*) FROM application_test) AS worth
        FROM failures GROUP BY leaf, failed),
    shares AS (
        SELECT leaf, failed, feature, sum(worth / if(feature IN failed, -b, a)) AS share
        FROM (
            SELECT leaf, own.failed, other.n AS a, own.n AS b,
                other.worth * gamma(a + 1) * gamma(b + 1) / gamma(a + b + 1) AS worth,
                unnest(own.failed || other.failed) AS feature
            FROM patterns AS own JOIN patterns AS other USING (leaf)
            WHERE NOT list_has_any(own.failed, other.failed))
        GROUP BY leaf, failed, feature),
    totals AS (
        SELECT sk_id_curr, feature, fsum(share) AS total
        FROM failures JOIN shares USING (leaf, failed) GROUP BY sk_id_curr, feature)
    SELECT sk_id_curr, feature, number, coalesce(total, 0) AS contribution
    FROM inputs LEFT JOIN totals USING (sk_id_curr, feature))"""

TREE_ATTRIBUTION = f"""
    SELECT sk_id_curr, feature, contribution,
        (SELECT avg(margin) FROM ({TREE_SCORES})) AS base_value
    FROM {_TREE_CONTRIBUTIONS}
"""

GLOBAL_IMPORTANCE = f"""
    SELECT feature,
        (row_number() OVER (ORDER BY round(avg(abs(contribution)), 9) DESC, feature))::INTEGER
            AS importance_rank,
        avg(abs(contribution)) AS mean_abs_contribution,
        covar_pop(number, contribution) AS value_covariance
    FROM {_TREE_CONTRIBUTIONS} GROUP BY feature QUALIFY importance_rank <= 20
"""

CONTRIBUTION_BY_DECILE = f"""
    SELECT feature, decile, min(number) AS min_value, max(number) AS max_value,
        count(*) AS row_count, avg(contribution) AS mean_contribution,
        min(contribution) AS min_contribution, max(contribution) AS max_contribution
    FROM (SELECT *, {decile_sql("feature")} AS decile FROM {_TREE_CONTRIBUTIONS})
    GROUP BY feature, decile
"""
