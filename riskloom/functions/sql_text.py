"""Helpers for building Spark SQL expression strings.

Projections over hundreds of columns are built as SQL strings and passed to Spark in one call,
since building them from ``Column`` objects costs several JVM round trips per operator.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def number(name: str) -> str:
    """Return SQL that casts a column to double and converts NaN to null."""
    return f"nanvl(CAST({quote(name)} AS DOUBLE), CAST(NULL AS DOUBLE))"


def literal(value: str | float | None) -> str:
    """Format a value as a SQL string, double or NULL literal.

    Strings with special characters are hex-encoded so that parser settings cannot affect them.
    """
    if value is None:
        return "NULL"
    if isinstance(value, str):
        is_safe = re.fullmatch(r"[\w ,./-]*", value, re.ASCII)
        return f"'{value}'" if is_safe else f"CAST(X'{value.encode().hex()}' AS STRING)"
    return (
        f"{float(value)!r}D" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    )


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"
