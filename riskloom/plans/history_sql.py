"""DuckDB SQL queries for the credit history features."""


def _mode_sql(table: str, key: str, column: str) -> str:
    return f"""(
        SELECT {key}, {column} AS winner FROM {table} GROUP BY {key}, {column}
        QUALIFY row_number() OVER (
            PARTITION BY {key} ORDER BY count(*) DESC, {column} NULLS LAST) = 1)"""


LOAN_BALANCE_ROLLUP = f"""
    SELECT sk_id_bureau, count(*) AS bureau_balance_count,
        coalesce(sum(months_balance), 0)::BIGINT AS total_months_balance,
        winner AS status_frequency
    FROM bureau_balance
    JOIN {_mode_sql("bureau_balance", "sk_id_bureau", "status")} USING (sk_id_bureau)
    GROUP BY sk_id_bureau, winner
"""

LOANS_WITH_HISTORY = f"""
    SELECT sk_id_bureau, sk_id_curr, credit_active, amt_credit_sum,
        bureau_balance_count, total_months_balance, status_frequency
    FROM bureau LEFT JOIN ({LOAN_BALANCE_ROLLUP}) USING (sk_id_bureau)
"""

APPLICANT_BUREAU_ROLLUP = f"""
    WITH loans AS ({LOANS_WITH_HISTORY})
    SELECT sk_id_curr, count(*) AS bureau_count, avg(amt_credit_sum) AS amt_credit_mean,
        count(*) FILTER (credit_active = 'Active') AS active_loans,
        count(*) FILTER (credit_active <> 'Active') AS closed_loans,
        coalesce(sum(bureau_balance_count), 0)::BIGINT AS bureau_balance_count,
        coalesce(sum(total_months_balance), 0)::BIGINT AS total_months_balance,
        winner AS status_frequency
    FROM loans JOIN {_mode_sql("loans", "sk_id_curr", "status_frequency")} USING (sk_id_curr)
    GROUP BY sk_id_curr, winner
"""

APPLICANT_PREVIOUS_ROLLUP = f"""
    SELECT sk_id_curr, count(*) AS previous_application_count,
        coalesce(sum(amt_annuity), 0) AS total_amt_annuity,
        coalesce(sum(amt_application), 0) AS total_amt_application,
        coalesce(sum(amt_credit), 0) AS total_amt_credit,
        coalesce(sum(amt_goods_price), 0) AS total_amt_goods_price,
        count(*) FILTER (flag_last_appl_per_contract = 'Y') AS approved_last_appl_per_contract,
        count(*) FILTER (flag_last_appl_per_contract = 'N') AS not_approved_last_appl_per_contract,
        in_day.winner AS nflag_last_appl_in_day,
        count(*) FILTER (name_contract_status = 'Approved') AS name_contract_status_approved,
        count(*) FILTER (name_contract_status = 'Refused') AS name_contract_status_refused,
        count(*) FILTER (name_contract_status = 'Canceled') AS name_contract_status_canceled,
        count(*) FILTER (name_contract_status = 'Unused offer') AS name_contract_status_unused,
        insured.winner AS nflag_insured_on_approval
    FROM previous_application
    JOIN {_mode_sql("previous_application", "sk_id_curr", "nflag_last_appl_in_day")} AS in_day
        USING (sk_id_curr)
    JOIN {_mode_sql("previous_application", "sk_id_curr", "nflag_insured_on_approval")} AS insured
        USING (sk_id_curr)
    GROUP BY sk_id_curr, in_day.winner, insured.winner
"""

APPLICANT_APPROVAL_RATES = """
    SELECT sk_id_curr, count(*) AS previous_application_count,
        count(*) FILTER (name_contract_status = 'Approved') / count(*) AS approval_rate,
        count(*) FILTER (name_contract_status = 'Refused') / count(*) AS refusal_rate
    FROM previous_application GROUP BY sk_id_curr
"""

JOIN_PREVIOUS_WITH_SUFFIX = f"""
    SELECT sk_id_curr, amt_credit, amt_annuity, amt_goods_price,
        total_amt_annuity AS amt_annuity_previous, total_amt_application AS amt_application,
        total_amt_credit AS amt_credit_previous, total_amt_goods_price AS amt_goods_price_previous
    FROM application_train LEFT JOIN ({APPLICANT_PREVIOUS_ROLLUP}) USING (sk_id_curr)
"""


def _link_audit_sql(child: str, parent: str, key: str) -> str:
    return f"""
        SELECT '{child}' AS child_table, coalesce(sum(children), 0)::BIGINT AS child_rows,
            coalesce(sum(children) FILTER (parents IS NULL), 0)::BIGINT AS orphan_rows,
            count(*) FILTER (parents IS NULL) AS orphan_keys, count(parents) AS parent_keys,
            count(*) FILTER (children IS NULL) AS childless_keys,
            count(*) FILTER (parents > 1) AS repeated_parent_keys,
            coalesce(max(children), 0) AS max_rows_per_key
        FROM (SELECT {key}, count(*) AS children FROM {child} GROUP BY {key})
        FULL JOIN (SELECT {key}, count(*) AS parents FROM {parent} GROUP BY {key}) USING ({key})"""


_APPLICANTS = """(
    SELECT sk_id_curr FROM application_train UNION ALL SELECT sk_id_curr FROM application_test)"""

HISTORY_LINK_AUDIT = f"""
    {_link_audit_sql("bureau_balance", "bureau", "sk_id_bureau")}
    UNION ALL {_link_audit_sql("bureau", _APPLICANTS, "sk_id_curr")}
    UNION ALL {_link_audit_sql("previous_application", _APPLICANTS, "sk_id_curr")}
"""
