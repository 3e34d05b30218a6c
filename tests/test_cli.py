"""The command-line runner."""

import os

from keyforge.__main__ import main


def test_runs_a_job(spark, tables, scratch):
    out = os.path.join(scratch, "latest")
    assert main(["latest_by_key", tables, out]) == 0
    assert spark.read.parquet(out).columns == ["kv_key", "kv_value"]
    assert spark.read.parquet(out).count() > 0
