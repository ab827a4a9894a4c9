"""Small, narrow raw tables covering edge cases. All values are synthetic test data."""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_STRINGS = [
    *(
        "plain",
        "Plain",
        "plain ",
        " lead",
        "",
        "N/A",
        "null",
        "a,b",
        'say "hi"',
        "it's",
        "#1",
    ),
    *(
        "back\\slash\\",
        "two\nlines",
        "a__b.c",
        "${user.name}",
        "caf\u00e9",
        "cafe\u0301",
    ),
    *("\uff21", "\U0001f381", "x" * 3000),
]
HEADER = "sk_id_bureau,sk_id_curr,lender,credit_active,days_credit,amt_credit_sum"
# Synthetic CSV files, including deliberately malformed lines.
CSV_FILES = {
    "clean.csv": [
        HEADER,
        "1,2,Bank,Active,-3,4.5",
        '"1","2","A ""B"", C","","-3","4e2"',
    ],
    "broken.csv": [
        *(
            HEADER,
            "",
            "1,2,3",
            "1,2,a,b,3,4,5",
            '1,2,"open,b,3,4',
            '1,2,a"b,c,3,4',
            ",,,,,",
        ),
        *(
            '1,2,"a"b,c,3,4',
            '1,2,a,b,"",4',
            "1,2,a,b, 3,4",
            "1,2,a,b,+3,4",
            "1,2,a,b,3,.5",
        ),
        *(
            "1,2,a,b,3,5.",
            "1,2,a,b,3,1e999",
            "1,2,a,b,3,NaN",
            "1,2,a,b,3,4d",
            "1,2,a,b,\u0663,4",
        ),
        *(
            "9223372036854775808,2,a,b,3,4",
            "-9223372036854775808,0000000000000000000002,,,,",
        ),
        *(
            ",x,a,b,3,4",
            "1,,a,b,3,4",
            "1,2,a,b,3,4\n",
            '1,2,a,b,3,"1,250.00"',
            "1,2,a,b,3.0,4",
        ),
        '1,2,"' + 'long ""text"", ' * 5000 + '",b,3,-0',
    ],
    "header only.csv": ['a,"b,c",'],
    "bad header.csv": ['a,"b', "1,2"],
    "one column.csv": ["n", "1", "", "99999999999999999999"],
}


def make_edge_case_tables(
    n_applicants: int = 400, seed: int = 5
) -> dict[str, pa.Table]:
    rng = np.random.default_rng(seed)

    def with_nulls(values, null_fraction=0.1):
        return pa.array(values, mask=rng.random(len(values)) < null_fraction)

    def sample(values, count, null_fraction=0.1):
        return with_nulls(
            [values[i] for i in rng.integers(len(values), size=count)], null_fraction
        )

    def sample_skewed_keys(keys, count):
        return np.where(rng.random(count) < 1 / 3, keys[0], rng.choice(keys, count))

    ids = rng.permutation(n_applicants) * 3 + 2**40
    risk = rng.random(n_applicants)
    applications = pa.table(
        {
            "sk_id_curr": ids,
            "target": (rng.random(n_applicants) < 0.7 * risk**2).astype(int),
            "referral": sample(EDGE_CASE_STRINGS, n_applicants),
            "amt_credit": with_nulls(rng.lognormal(10, 1, n_applicants).round(2)),
            "amt_annuity": with_nulls(rng.normal(0, 1, n_applicants).round(0), 0.5),
            "amt_goods_price": with_nulls(rng.random(n_applicants), 0.8),
            "constant": with_nulls(np.full(n_applicants, 0.1)),
            "empty_number": pa.nulls(n_applicants, pa.float64()),
            "empty_text": pa.nulls(n_applicants, pa.string()),
            "rare flag": with_nulls((rng.random(n_applicants) < 0.06).astype(int)),
            "days.employed": sample([-900, -20, -20, 0, 99999], n_applicants),
            "branch": sample(
                [f"branch {n}" for n in range(4 * n_applicants)], n_applicants, 0.02
            ),
            "ext_risk_1": with_nulls(risk.round(1), 0.4),
            "ext_risk_2": with_nulls(risk, 0.02),
            "ext_risk_3": pa.nulls(n_applicants, pa.float64()),
        }
    )
    n_labelled = n_applicants * 9 // 10
    ids_with_history = np.concatenate([ids[::2], [1, 2, 3]])
    loan_ids = np.arange(n_applicants) + 2**35
    timestamps = [
        datetime(2025, 6, 7, 23) + timedelta(hours=h)
        for h in (0, 1, 168, 169, 340, 520)
    ]
    n_loans = 3 * n_applicants
    n_balances = 6 * n_applicants
    n_previous = 2 * n_applicants
    amounts = [-5.25, 0.0, 100.5, 2000.0]
    lines = [
        (name, *line) for name, file in CSV_FILES.items() for line in enumerate(file, 1)
    ]
    return {
        "application_train": applications[:n_labelled],
        "application_test": applications[n_labelled:].drop_columns("target"),
        "bureau": pa.table(
            {
                "sk_id_bureau": sample_skewed_keys(loan_ids[:-20], n_loans),
                "sk_id_curr": sample_skewed_keys(ids_with_history, n_loans),
                "credit_active": sample(
                    ["Active", "active", "Active ", "Closed", ""], n_loans
                ),
                "amt_credit_sum": sample(amounts, n_loans, 0.5),
                "lender": sample(EDGE_CASE_STRINGS, n_loans),
                "reported_at": sample(timestamps, n_loans),
            }
        ),
        "bureau_balance": pa.table(
            {
                "sk_id_bureau": sample_skewed_keys(loan_ids[::2], n_balances),
                "months_balance": sample([0, -1, -2], n_balances, 0.4),
                "status": sample(
                    ["0", "C", "c", "", "\uff21", "\U0001f381"], n_balances, 0.25
                ),
                "reported_at": sample(timestamps, n_balances),
            }
        ),
        "previous_application": pa.table(
            {
                "sk_id_prev": rng.integers(50, size=n_previous),
                "sk_id_curr": sample_skewed_keys(ids[::3], n_previous),
                "amt_annuity": sample(amounts, n_previous, 0.7),
                "amt_application": sample(amounts, n_previous),
                "amt_credit": sample(amounts, n_previous),
                "amt_goods_price": pa.nulls(n_previous, pa.float64()),
                "flag_last_appl_per_contract": sample(["Y", "N", "y"], n_previous),
                "nflag_last_appl_in_day": sample([0, 1, 7], n_previous, 0.3),
                "name_contract_status": sample(
                    ["Approved", "Refused", "Canceled", "Unused offer", "Refused "],
                    n_previous,
                ),
                "nflag_insured_on_approval": sample([0.0, 1.0], n_previous, 0.4),
                "reported_at": sample(timestamps, n_previous),
            }
        ),
        "bureau_csv_lines": _make_table_with_ids(
            "line_id file_name line_no line_text", lines
        ),
        "saved_linear_terms": _make_table_with_ids(
            "term_id feature category fill_value weight",
            [
                (None, None, 0.0, -1.0),
                (None, "plain", 0.0, 0.25),
                ("ext_risk_2", None, 0.5, 2.0),
                ("ext_risk_2", None, 0.5, 2.0),
                ("EXT_RISK_2", None, 0.3, 1.0),
                ("days.employed", None, -20.0, 1e-6),
                ("referral", None, 2.0, 0.1),
                ("rare flag", "1", 0.0, 9.0),
                ("referral", "never seen", 0.0, 9.0),
                *(
                    ("referral", text, 0.0, float(rng.normal()))
                    for text in EDGE_CASE_STRINGS
                ),
            ],
        ),
        "saved_tree_nodes": _make_table_with_ids(
            "node_id tree_no slot feature threshold missing_left node_value",
            _make_tree_nodes(rng),
        ),
    }


def _make_table_with_ids(columns: str, rows: list[tuple]) -> pa.Table:
    return pa.table(
        [list(range(1, len(rows) + 1)), *map(list, zip(*rows))], columns.split()
    )


def _make_tree_nodes(rng: np.random.Generator) -> list[tuple]:
    """Generate trees with missing roots and children, and unknown or repeated split features."""
    splits = [
        *(
            ("ext_risk_1", 0.5),
            ("ext_risk_2", 0.3),
            ("ext_risk_2", 0.6),
            ("ext_risk_2", 0.8),
        ),
        *(
            ("days.employed", -20.0),
            ("rare flag", 0.0),
            ("Ext_Risk_1", 0.5),
            ("referral", 1.0),
        ),
        *((None, 0.5), ("constant", None)),
    ]
    return [
        (
            tree,
            slot,
            *splits[rng.integers(len(splits))],
            rng.random() < 0.5,
            rng.normal(),
        )
        for tree in range(12)
        for slot in range(1 if tree else 2, 32)
        if rng.random() < 0.9
    ]


def write_edge_case_tables(
    out_dir: Path, tables: dict[str, pa.Table] | None = None
) -> None:
    for name, table in (tables or make_edge_case_tables()).items():
        pq.write_table(table, out_dir / f"{name}.parquet")
