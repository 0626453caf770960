"""Tests for the command-line interface."""

import pandas as pd

from quern import cli


def test_runs_job_and_saves_result(spark, awkward_tables, tmp_path):
    options = ["--bins=2", '--widths={"population": 1}', f"--save={tmp_path}/r"]
    cli.main(["housing", "histograms", awkward_tables, *options])
    bins_per_column = pd.read_parquet(tmp_path / "r").column_name.value_counts()
    assert (bins_per_column["population"], bins_per_column["latitude"]) == (4, 2)
