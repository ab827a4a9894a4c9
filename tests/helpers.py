"""Assertion helpers and naive reference implementations for the tests."""

from contextlib import contextmanager
from itertools import combinations
from math import factorial
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from riskloom.sources.tables import local_table

MATRIX_SCHEMA = "id bigint, y bigint, features struct<size: int, indices: array<int>, values: array<double>>"


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(actual, expected) -> None:
    """Assert that two DataFrames or Arrow tables have equal schemas and rows, in any row order."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls of {name}"
        if name in float_columns:
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-11, 1e-9, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name


def rows(df, *order_by) -> list[tuple]:
    return [tuple(row) for row in (df.orderBy(*order_by) if order_by else df).collect()]


@contextmanager
def settings(spark, values: dict[str, str]):
    """Override session settings for the duration of a ``with`` block."""
    previous = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


def get_file_mtimes(root_dir: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root_dir).rglob("*")
        if path.is_file()
    }


def make_matrix(spark, x: np.ndarray, y: np.ndarray):
    """Build a feature matrix with columns ``id``, ``y`` and ``features`` from dense arrays."""
    num_features = x.shape[1]
    records = [
        (
            i,
            int(label),
            {
                "size": num_features,
                "indices": list(range(num_features)),
                "values": values.tolist(),
            },
        )
        for i, (values, label) in enumerate(zip(x, y))
    ]
    return local_table(spark, records, MATRIX_SCHEMA)


def matrix_to_arrays(matrix, key: str, label: str) -> tuple[np.ndarray, np.ndarray]:
    """Collect a feature matrix into dense feature and label arrays, sorted by key."""
    records = matrix.toArrow().sort_by(key).to_pylist()
    x = np.zeros((len(records), records[0]["features"]["size"]))
    for row, record in zip(x, records):
        row[record["features"]["indices"]] = record["features"]["values"]
    return x, np.array([record[label] for record in records])


def pairwise_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (
        float(np.mean(np.sign(scores[labels == 1, None] - scores[labels == 0])) + 1) / 2
    )


def reference_f1(labels, probabilities) -> float:
    predictions = probabilities > 0.5
    return (
        2
        * np.sum(predictions & (labels == 1))
        / max(predictions.sum() + labels.sum(), 1)
    )


def fit_reference_logistic(x, y, c, class_weights=None) -> tuple[np.ndarray, float]:
    """Return the fitted coefficients (intercept last) and objective; weights default to balanced."""
    weights = c * np.asarray(class_weights or len(y) / (2 * np.bincount(y)))[y]
    design = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag([1.0] * x.shape[1] + [0.0])
    coef = np.zeros(design.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-design @ coef))
        gradient = design.T @ (weights * (p - y)) + ridge @ coef
        coef -= (
            np.linalg.solve(
                design.T * (weights * p * (1 - p)) @ design + ridge, gradient
            )
            / 2
        )
    loss = weights @ np.logaddexp(0, np.where(y, -1, 1) * (design @ coef))
    return coef, loss + coef @ ridge @ coef / 2


def logistic_probabilities(coef, x) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ coef[:-1] + coef[-1], -500, 500)))


def shapley_by_enumeration(
    margin_fn, row: np.ndarray, background: np.ndarray
) -> np.ndarray:
    """Compute exact Shapley values by evaluating every feature subset."""
    num_features = len(row)
    subset_values = {}
    for size in range(num_features + 1):
        for subset in combinations(range(num_features), size):
            samples = background.copy()
            samples[:, subset] = row[list(subset)]
            subset_values[frozenset(subset)] = np.mean(margin_fn(samples))
    values = np.zeros(num_features)
    for subset in subset_values:
        for feature in set(range(num_features)) - subset:
            weight = (
                factorial(len(subset))
                * factorial(num_features - len(subset) - 1)
                / factorial(num_features)
            )
            values[feature] += weight * (
                subset_values[subset | {feature}] - subset_values[subset]
            )
    return values
