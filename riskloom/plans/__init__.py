"""Lending reports and jobs, built from the operators and models.

A report is a function of ``(spark, data_dir)``, where ``data_dir`` holds one Parquet table per
raw table. Each ``_sql`` module is a DuckDB SQL reference implementation of its sibling, for tests.
"""
