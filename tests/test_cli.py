"""The command-line entry point lists jobs and writes a job's result."""

from __future__ import annotations

from wagewise.__main__ import jobs, main


def test_run_writes_result(spark, sf001, scratch):
    assert main(["records_by_year", sf001, f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() == 3
