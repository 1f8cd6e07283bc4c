"""The tables a job reads, by name, from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw extract rows as delivered: every pay, hours and date field is still text.
PAY_RECORDS_SCHEMA = (
    "record_id bigint, source_file string, ingested_at timestamp, fiscal_year int, "
    "agency_name string, title_description string, work_location_borough string, "
    "pay_basis string, leave_status string, agency_start_date string, base_salary string, "
    "regular_gross_paid string, total_ot_paid string, total_other_pay string, "
    "regular_hours string, ot_hours string"
)

TABLES = ("pay_records", "salary_scores", "risk_scores", "feature_weights")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))
