"""Loan-default analytics on Spark: history rollups, profiling, training, explanation, scoring."""

__version__ = "0.1.0"
