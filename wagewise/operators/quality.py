"""Data-quality views of the delivered text and pay terms.

Text is kept exactly as delivered throughout the analysis, so these views
size what that choice leaves split apart, and which pay terms the salary
bounds exclude because rates are not annualised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagewise.operators.cleaning import CURRENT_ROWS_SQL, PARSED_RECORDS_SQL, in_analysed_years, is_valid
from wagewise.settings import PayrollSettings

_DEFAULT = PayrollSettings()
TEXT_COLUMNS = ("agency_name", "title_description", "work_location_borough")


def normalised(c: Column) -> Column:
    """Upper case, inner runs of spaces collapsed, outer spaces removed."""
    return F.upper(F.trim(F.regexp_replace(c, r"\s+", " ")))


def text_variants(current: DataFrame, columns: tuple[str, ...] = TEXT_COLUMNS) -> DataFrame:
    """Per column, normalised values delivered in more than one spelling.

    One row per (column_name, normalised value) with variants = distinct
    stored spellings, rows = current records carrying any of them.
    """
    long = current.select(*columns).unpivot([], list(columns), "column_name", "value").filter(
        F.col("value").isNotNull()
    )
    return (
        long.groupBy("column_name", normalised(F.col("value")).alias("normalised"))
        .agg(F.count_distinct("value").alias("variants"), F.count(F.lit(1)).alias("rows"))
        .filter(F.col("variants") > 1)
    )


def pay_basis_mix(parsed: DataFrame, settings: PayrollSettings = _DEFAULT) -> DataFrame:
    """Per fiscal year and pay basis: records, salaries at or below the floor, above the cap, valid."""
    year_rows = parsed.filter(in_analysed_years(settings))
    s = F.col("base_salary")
    return year_rows.groupBy("fiscal_year", "pay_basis").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(s <= settings.min_salary).alias("below_floor"),
        F.count_if(s >= settings.max_salary).alias("above_cap"),
        F.count_if(s.isNull()).alias("no_salary"),
        F.count_if(is_valid(settings)).alias("valid"),
    )


# Reference SQL (DuckDB dialect) over a view named pay_records.

TEXT_VARIANTS_SQL = f"""
WITH c AS ({CURRENT_ROWS_SQL}),
l AS (
  SELECT 'agency_name' AS column_name, agency_name AS value FROM c
  UNION ALL SELECT 'title_description', title_description FROM c
  UNION ALL SELECT 'work_location_borough', work_location_borough FROM c
)
SELECT column_name, upper(trim(regexp_replace(value, '\\s+', ' ', 'g'))) AS normalised,
       count(DISTINCT value)::BIGINT AS variants, count(*)::BIGINT AS rows
FROM l WHERE value IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT value) > 1
"""

PAY_BASIS_MIX_SQL = f"""
SELECT fiscal_year, pay_basis, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE base_salary <= 10000)::BIGINT AS below_floor,
       count(*) FILTER (WHERE base_salary >= 500000)::BIGINT AS above_cap,
       count(*) FILTER (WHERE base_salary IS NULL)::BIGINT AS no_salary,
       count(*) FILTER (WHERE base_salary > 10000 AND base_salary < 500000
                        AND years_of_service >= 0 AND years_of_service <= 50)::BIGINT AS valid
FROM ({PARSED_RECORDS_SQL}) WHERE fiscal_year IN (2023, 2024, 2025)
GROUP BY fiscal_year, pay_basis
"""
