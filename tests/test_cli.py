"""The command line runs a report into a Parquet folder."""

from __future__ import annotations

from conftest import data_dir
from partsflow.__main__ import main
from partsflow.plans import sales


def test_cli_writes_a_report(spark, tmp_path):
    out = str(tmp_path / "daily")
    main(["daily_sales", "--source", data_dir("sf0.001"), "--out", out])
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    expected = sorted(tuple(r) for r in sales.run_daily_sales(spark, data_dir("sf0.001")).collect())
    assert got == expected
