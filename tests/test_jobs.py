"""End-to-end job tests, from CSV to saved results, with reduced grids for the six model families."""

import json
import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from riskloom import cli
from riskloom.plans import profiling_sql
from riskloom.plans.families import FAMILIES
from riskloom.plans.profiling import profile_csv
from riskloom.sources.tables import read_table
from tests.helpers import assert_tables_equal, run_sql

SMALL_GRID = {"rounds": (4,), "trees": (6,), "max_depth": (2, 3)}
SMALL_FAMILIES = [
    replace(
        family,
        grid={
            name: SMALL_GRID.get(name, values) for name, values in family.grid.items()
        },
    )
    for family in FAMILIES
]
QUICK_SEARCH_OPTIONS = {"families": SMALL_FAMILIES[2:3], "candidates": 1}


def test_cli_writes_report(spark, odd_dir, out_dir, capsys):
    cli.main(["report", "class_distribution", odd_dir, "--out", out_dir])
    assert "Non-Default" in capsys.readouterr().out
    assert_tables_equal(
        spark.read.parquet(out_dir), run_sql(odd_dir, profiling_sql.CLASS_DISTRIBUTION)
    )
