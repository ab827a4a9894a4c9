"""Scalar column expressions shared across operators."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_sub,
    dayofweek,
    exp,
    from_json,
    lit,
    md5,
    rint,
    try_divide,
)


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal. Catalyst constant-folds it, so its length does not affect codegen."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    return try_divide(numerator * 100.0, denominator)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sigmoid(log_odds: Column) -> Column:
    return 1.0 / (1.0 + exp(-log_odds))


def rounded_sort_key(value: Column, decimals: int) -> Column:
    """Return a sort key that orders like ``round(value, decimals)`` without decimal arithmetic."""
    return rint(value * float(10**decimals))


def seeded_digest(key: str, seed: int) -> Column:
    """Return the hex MD5 of ``'<seed>:<key>'`` for deterministic pseudo-random ordering."""
    return md5(concat(lit(f"{seed}:"), col(key).cast("string")))


def week_start(timestamp: Column) -> Column:
    """Return the Sunday on or before a timestamp."""
    day = timestamp.cast("date")
    return date_sub(day, dayofweek(day) - 1)
