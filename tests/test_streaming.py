"""Streaming jobs resume after a stop and end equal to one uninterrupted run."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.test_boundaries import RAW_SCHEMA, T0, raw_row
from wagewise.plans import streams
from wagewise.streaming import jobs



def stream(spark, folder):
    return jobs.extract_stream(spark, folder, "*.parquet", max_files_per_trigger=1)


def later(days):
    return T0 + dt.timedelta(days=days)


def batches():
    # Record 1 is corrected later (salary leaves the valid range), and its old version arrives last.
    first = [raw_row(1, salary="$50,000.00", ot="650.00", at=later(1)), raw_row(2, at=later(1)),
             raw_row(2, at=later(1))]
    second = [raw_row(1, salary="N/A", at=later(5)), raw_row(3, ot="700.00", at=later(2))]
    third = [raw_row(1, salary="$55,000.00", at=later(0)), raw_row(4, year=None, at=later(3))]
    return [first, second, third]


def run_in_steps(spark, root, start, read, stop_after):
    src, table, ck = f"{root}/src", f"{root}/table", f"{root}/ck"
    os.makedirs(src, exist_ok=True)
    parts = batches()
    for i, rows in enumerate(parts):
        # The source is a folder of files; each file lands in its own subfolder-free name.
        spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{root}/stage{i}")
        for f in os.listdir(f"{root}/stage{i}"):
            if f.endswith(".parquet"):
                os.link(f"{root}/stage{i}/{f}", f"{src}/part{i}-{f}")
        if i + 1 in stop_after or i == len(parts) - 1:
            start(spark, stream(spark, src), table, ck)
    return read(spark, table)


def test_ingest_resumes_without_loss_or_repeats(spark, scratch):
    start = lambda s, src, t, c: jobs.start_ingest(s, src, t, c)
    once = run_in_steps(spark, f"{scratch}/a", start, lambda s, t: s.read.parquet(t), stop_after=set())
    steps = run_in_steps(spark, f"{scratch}/b", start, lambda s, t: s.read.parquet(t), stop_after={1, 2})
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, steps.collect()))
    assert once.count() == 6  # seven rows arrive; the exact copy of record 2 counts once


def test_upsert_keeps_latest_version_whatever_the_order(spark, scratch):
    table = run_in_steps(spark, scratch, jobs.start_upsert, jobs.read_current_table, stop_after={1, 2})
    rows = {r["record_id"]: r for r in table.collect()}
    assert rows[1]["base_salary"] == "N/A"
    assert sorted(rows) == [1, 2, 3, 4]


def test_risk_counts_move_with_corrections(spark, scratch):
    counts = run_in_steps(spark, scratch, jobs.start_risk_counts, jobs.read_risk_counts, stop_after={1, 2})
    got = {(r["agency_name"], r["fiscal_year"]): (r["n"], r["at_risk_rows"]) for r in counts.collect()}
    # Record 1's latest version has no valid salary, so only records 2 and 3 count; 3 is at risk.
    assert got == {("AGENCY A", 2024): (2, 1)}


def test_daily_arrivals_count_every_row(spark, scratch):
    counts = run_in_steps(spark, scratch, jobs.start_daily_arrivals, jobs.read_daily_arrivals, stop_after={1})
    got = {r["day"]: (r["rows"], r["records"], r["files"]) for r in counts.collect()}
    assert got[later(1).date()] == (3, 2, 1)
    assert sum(v[0] for v in got.values()) == 7


def test_upsert_compaction_keeps_latest_versions(spark, scratch):
    start = lambda s, src, t, c: jobs.start_upsert(s, src, t, c, compact_every=2)
    table = run_in_steps(spark, scratch, start, jobs.read_current_table, stop_after={1, 2})
    rows = {r["record_id"]: r for r in table.collect()}
    assert rows[1]["base_salary"] == "N/A"
    assert sorted(rows) == [1, 2, 3, 4]
    assert len(table.collect()) == 4


def test_risk_counts_compact_and_read_faults_raise(spark, scratch):
    start = lambda s, src, t, c: jobs.start_risk_counts(s, src, t, c, compact_every=2)
    counts = run_in_steps(spark, scratch, start, jobs.read_risk_counts, stop_after={1, 2})
    assert [tuple(r) for r in counts.collect()] == [("AGENCY A", 2024, 2, 1)]
    assert os.path.isdir(f"{scratch}/table/base")


def test_read_fault_is_no_empty_table(spark, scratch):
    assert jobs.read_current_table(spark, f"{scratch}/absent") is None
    os.makedirs(f"{scratch}/broken/_commits/batch=0")
    with open(f"{scratch}/broken/_commits/batch=0/part-0.json.gz", "wb") as marker:
        marker.write(b"not compressed")  # deliberately corrupted for the test
    with pytest.raises(Exception, match="part-0"):
        jobs.read_current_table(spark, f"{scratch}/broken")


def test_job_with_a_target_resumes(spark, scratch):
    src, target = f"{scratch}/src", f"{scratch}/target"
    os.makedirs(src)
    seen = []
    for i, rows in enumerate(batches()):
        spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.parquet(f"{scratch}/stage{i}")
        part = next(f for f in os.listdir(f"{scratch}/stage{i}") if f.endswith(".parquet"))
        os.link(f"{scratch}/stage{i}/{part}", f"{src}/part{i}.parquet")
        seen.append(streams.upsert_current_records(spark, src, files="part*.parquet", target=target).count())
    assert seen == [2, 3, 4]
    assert len(os.listdir(f"{target}/table/delta")) == 3
