"""Streaming jobs run to completion over the extract files of a folder.

Each job processes every file available now. ``target`` names the folder of its
table and checkpoint: a later call with the same one goes on where the last one
ended. Without it, a run starts anew in a fresh folder under the shared one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wagewise.operators.cleaning import CLEAN_TABLE_SQL, CURRENT_ROWS_SQL, PARSED_RECORDS_SQL
from wagewise.operators.deliveries import DAILY_ARRIVALS_SQL
from wagewise.session import fresh_path
from wagewise.sources.tables import table_path
from wagewise.streaming import jobs

PAY_RECORDS_FILES = "pay_records.parquet"


def _source(spark: SparkSession, folder: str, files: str) -> DataFrame:
    """The pay_records stream: a table folder's part files, or matching files of ``folder``."""
    table = table_path(folder, "pay_records")
    if "://" in folder or os.path.isdir(table):
        return jobs.extract_stream(spark, table, "*.parquet")
    return jobs.extract_stream(spark, folder, files)


def _paths(spark: SparkSession, name: str, target: str | None) -> tuple[str, str]:
    base = target or fresh_path(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def ingest_pay_stream(
    spark: SparkSession, folder: str, files: str = PAY_RECORDS_FILES, target: str | None = None
) -> DataFrame:
    """Stream extract rows into an append-only typed table, copies dropped."""
    table, checkpoint = _paths(spark, "ingest", target)
    jobs.start_ingest(spark, _source(spark, folder, files), table, checkpoint)
    return spark.read.parquet(table)


def daily_arrivals(
    spark: SparkSession, folder: str, files: str = PAY_RECORDS_FILES, target: str | None = None
) -> DataFrame:
    """Stream extract rows into counts of rows, records and files per arrival day."""
    table, checkpoint = _paths(spark, "daily-arrivals", target)
    jobs.start_daily_arrivals(spark, _source(spark, folder, files), table, checkpoint)
    return jobs.read_daily_arrivals(spark, table)


def upsert_current_records(
    spark: SparkSession, folder: str, files: str = PAY_RECORDS_FILES, target: str | None = None
) -> DataFrame:
    """Stream extract rows into a table holding each record's latest version."""
    table, checkpoint = _paths(spark, "current-records", target)
    jobs.start_upsert(spark, _source(spark, folder, files), table, checkpoint)
    return jobs.read_current_table(spark, table)


def stream_risk_counts(
    spark: SparkSession, folder: str, files: str = PAY_RECORDS_FILES, target: str | None = None
) -> DataFrame:
    """Stream extract rows into per-agency, per-year valid and at-risk counts."""
    table, checkpoint = _paths(spark, "risk-counts", target)
    jobs.start_risk_counts(spark, _source(spark, folder, files), table, checkpoint)
    return jobs.read_risk_counts(spark, table)


# Reference SQL (DuckDB dialect): what each job's table holds once every row has arrived.

INGEST_PAY_STREAM_SQL = f"""
SELECT DISTINCT record_id, source_file, ingested_at, fiscal_year, agency_name, title_description,
       work_location_borough, pay_basis, leave_status, agency_start_date, base_salary,
       regular_gross_paid, total_ot_paid, total_other_pay, regular_hours, ot_hours
FROM ({PARSED_RECORDS_SQL.replace(f"WITH cur AS ({CURRENT_ROWS_SQL}),", "WITH cur AS (SELECT * FROM pay_records),")})
"""

DAILY_ARRIVALS_STREAM_SQL = DAILY_ARRIVALS_SQL

UPSERT_CURRENT_RECORDS_SQL = CURRENT_ROWS_SQL

STREAM_RISK_COUNTS_SQL = f"""
SELECT agency_name, fiscal_year, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE at_risk = 1)::BIGINT AS at_risk_rows
FROM ({CLEAN_TABLE_SQL}) GROUP BY agency_name, fiscal_year
"""
