"""Audits of how extract rows were delivered: files, copies, corrections, lateness.

These read the raw rows, copies included. Exact copies are collapsed by a
map-side combined aggregate before anything is grouped per record, so a
record delivered many times costs one row per map task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewise.functions import utc_day
from wagewise.operators.cleaning import CURRENT_ROWS_SQL, RAW_COLUMNS, latest_versions

DAY_MICROS = 86_400_000_000

# Columns that make up a record's delivered values (all but delivery metadata).
VERSION_COLUMNS = tuple(c for c in RAW_COLUMNS if c not in ("source_file", "ingested_at"))


def delivery_audit(raw: DataFrame) -> DataFrame:
    """Per extract file: rows, distinct rows, records, first and last arrival, re-deliveries.

    A record counts as re-delivered in a file when the same record_id was
    ingested earlier than its latest row in that file, in any file.
    """
    # Rows sharing record_id and ingested_at are copies, so this is one row per distinct row.
    distinct = raw.groupBy("record_id", "source_file", "ingested_at").agg(F.count(F.lit(1)).alias("copies"))
    # Each record's first arrival, as an aggregate joined back: unlike a window over
    # record_id, adaptive execution can split a record with very many deliveries.
    first_seen = distinct.groupBy("record_id").agg(F.min("ingested_at").alias("record_first"))
    per_record = (
        distinct.join(first_seen, "record_id")
        .groupBy("source_file", "record_id")
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.min("ingested_at").alias("first_at"),
            F.max("ingested_at").alias("last_at"),
            (F.max("ingested_at") > F.min("record_first")).alias("redelivered"),
        )
    )
    return per_record.groupBy("source_file").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("distinct_rows").cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("records"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.count_if("redelivered").alias("redelivered"),
    )


def record_corrections(raw: DataFrame) -> DataFrame:
    """Records delivered with more than one distinct set of values.

    NULLs compare equal when versions are compared. First and latest salary
    and overtime text come from the rows at the first and last arrival.
    """
    version = F.struct(*VERSION_COLUMNS)
    grouped = raw.groupBy("record_id").agg(
        F.count_distinct(version).alias("versions"),
        F.min("ingested_at").alias("first_at"),
        F.max("ingested_at").alias("last_at"),
        F.min_by(F.struct("base_salary", "ot_hours"), "ingested_at").alias("_first"),
        F.max_by(F.struct("base_salary", "ot_hours"), "ingested_at").alias("_last"),
    )
    return grouped.filter(F.col("versions") > 1).select(
        "record_id",
        "versions",
        "first_at",
        "last_at",
        F.col("_first.base_salary").alias("first_base_salary"),
        F.col("_last.base_salary").alias("last_base_salary"),
        F.col("_first.ot_hours").alias("first_ot_hours"),
        F.col("_last.ot_hours").alias("last_ot_hours"),
    )


def lag_days(ts: str = "ingested_at", year: str = "fiscal_year"):
    """Whole days (rounded down) from July 1 00:00 UTC of the fiscal year to ``ts``."""
    close_micros = F.unix_date(F.make_date(F.col(year), F.lit(7), F.lit(1))).cast("bigint") * DAY_MICROS
    return F.floor((F.unix_micros(F.col(ts)) - close_micros) / F.lit(DAY_MICROS)).cast("int")


def late_arrivals_by_year(raw: DataFrame, late_after_days: int = 180) -> DataFrame:
    current = latest_versions(raw.select("record_id", "ingested_at", "fiscal_year"))
    lagged = current.filter(F.col("fiscal_year").isNotNull()).withColumn("lag_days", lag_days())
    return lagged.groupBy("fiscal_year").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("lag_days").alias("min_lag_days"),
        F.max("lag_days").alias("max_lag_days"),
        F.count_if(F.col("lag_days") > late_after_days).alias("over_180"),
    )


def daily_arrivals(raw: DataFrame) -> DataFrame:
    """Rows, distinct records and distinct files per UTC day of arrival (batch form)."""
    return raw.groupBy(utc_day("ingested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("record_id").alias("records"),
        F.count_distinct("source_file").alias("files"),
    )


# Reference SQL (DuckDB dialect) over a view named pay_records.

DELIVERY_AUDIT_SQL = """
WITH d AS (
  SELECT record_id, source_file, ingested_at, count(*) AS copies
  FROM pay_records GROUP BY record_id, source_file, ingested_at
),
f AS (SELECT *, min(ingested_at) OVER (PARTITION BY record_id) AS record_first FROM d),
r AS (
  SELECT source_file, record_id, sum(copies) AS rows, count(*) AS distinct_rows,
         min(ingested_at) AS first_at, max(ingested_at) AS last_at,
         max(ingested_at) > min(record_first) AS redelivered
  FROM f GROUP BY source_file, record_id
)
SELECT source_file, sum(rows)::BIGINT AS rows, sum(distinct_rows)::BIGINT AS distinct_rows,
       count(*)::BIGINT AS records, min(first_at) AS first_at, max(last_at) AS last_at,
       count(*) FILTER (WHERE redelivered)::BIGINT AS redelivered
FROM r GROUP BY source_file
"""

RECORD_CORRECTIONS_SQL = """
WITH v AS (
  SELECT record_id, count(*) AS versions FROM (
    SELECT DISTINCT record_id, fiscal_year, agency_name, title_description, work_location_borough,
           pay_basis, leave_status, agency_start_date, base_salary, regular_gross_paid,
           total_ot_paid, total_other_pay, regular_hours, ot_hours
    FROM pay_records) GROUP BY record_id HAVING count(*) > 1
),
e AS (
  SELECT record_id, min(ingested_at) AS first_at, max(ingested_at) AS last_at
  FROM pay_records GROUP BY record_id
)
SELECT v.record_id, v.versions::BIGINT AS versions, e.first_at, e.last_at,
       (SELECT any_value(base_salary) FROM pay_records p
         WHERE p.record_id = v.record_id AND p.ingested_at = e.first_at) AS first_base_salary,
       (SELECT any_value(base_salary) FROM pay_records p
         WHERE p.record_id = v.record_id AND p.ingested_at = e.last_at) AS last_base_salary,
       (SELECT any_value(ot_hours) FROM pay_records p
         WHERE p.record_id = v.record_id AND p.ingested_at = e.first_at) AS first_ot_hours,
       (SELECT any_value(ot_hours) FROM pay_records p
         WHERE p.record_id = v.record_id AND p.ingested_at = e.last_at) AS last_ot_hours
FROM v JOIN e USING (record_id)
"""

LATE_ARRIVALS_BY_YEAR_SQL = f"""
WITH c AS ({CURRENT_ROWS_SQL}),
l AS (
  SELECT fiscal_year,
         CAST(floor((epoch_us(ingested_at) - epoch_us(make_timestamptz(fiscal_year, 7, 1, 0, 0, 0, 'UTC')))
                    / 86400000000.0) AS INTEGER) AS lag_days
  FROM c WHERE fiscal_year IS NOT NULL
)
SELECT fiscal_year, count(*)::BIGINT AS records, min(lag_days) AS min_lag_days,
       max(lag_days) AS max_lag_days, count(*) FILTER (WHERE lag_days > 180)::BIGINT AS over_180
FROM l GROUP BY fiscal_year
"""

DAILY_ARRIVALS_SQL = """
SELECT CAST(to_timestamp(floor(epoch_us(ingested_at) / 86400000000.0) * 86400) AT TIME ZONE 'UTC' AS DATE)
         AS day,
       count(*)::BIGINT AS rows, count(DISTINCT record_id)::BIGINT AS records,
       count(DISTINCT source_file)::BIGINT AS files
FROM pay_records GROUP BY 1
"""
