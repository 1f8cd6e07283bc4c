"""Cleaning flow: current versions, year filter, parsing, features, validation.

The flow is one shuffle (the latest version per record_id) followed by narrow
projections and filters, so Catalyst collapses the parsing and feature
columns into a single generated-code stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagewise.functions import (
    MONEY_COLUMNS,
    derived_feature_columns,
    parse_amount,
    parse_start_date,
    years_of_service,
)
from wagewise.settings import PayrollSettings

_DEFAULT = PayrollSettings()

RAW_COLUMNS = (
    "record_id",
    "source_file",
    "ingested_at",
    "fiscal_year",
    "agency_name",
    "title_description",
    "work_location_borough",
    "pay_basis",
    "leave_status",
    "agency_start_date",
    *MONEY_COLUMNS,
)
CATEGORY_COLUMNS = ("agency_name", "title_description", "work_location_borough", "pay_basis", "leave_status")
DERIVED_COLUMNS = (
    "total_compensation",
    "ot_percentage",
    "years_squared",
    "years_cubed",
    "seniority_tier",
    "service_decade",
    "is_senior",
    "has_ot",
    "ot_risk_category",
    "at_risk",
)
CLEAN_COLUMNS = (
    "record_id",
    "ingested_at",
    "fiscal_year",
    *CATEGORY_COLUMNS,
    "agency_start_date",
    *MONEY_COLUMNS,
    "years_of_service",
    *DERIVED_COLUMNS,
)
# Columns each model's feature table needs complete.
SALARY_FEATURE_COLUMNS = (
    "base_salary",
    "fiscal_year",
    "years_of_service",
    "years_squared",
    "years_cubed",
    "seniority_tier",
    "service_decade",
    "is_senior",
    "agency_name",
    "work_location_borough",
    "title_description",
    "pay_basis",
    "leave_status",
)
RISK_FEATURE_COLUMNS = (
    "at_risk",
    "fiscal_year",
    "base_salary",
    "years_of_service",
    "agency_name",
    "title_description",
    "work_location_borough",
    "ot_hours",
    "total_ot_paid",
    "ot_risk_category",
)


def latest_versions(raw: DataFrame, key: str = "record_id", order: str = "ingested_at") -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    Rows sharing key and order value are copies, so any of them will do. The
    filter on row_number() = 1 lets Spark keep only the top row per key in
    each map task before the shuffle, so exact copies of a hot record never
    travel over the network.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return raw.withColumn("_version_rank", F.row_number().over(w)).filter("_version_rank = 1").drop(
        "_version_rank"
    )


def in_analysed_years(settings: PayrollSettings = _DEFAULT) -> Column:
    return F.col("fiscal_year").isin(list(settings.fiscal_years))


def fiscal_year_filter(current: DataFrame, settings: PayrollSettings = _DEFAULT) -> DataFrame:
    """Rows of the analysed fiscal years; a NULL year is dropped."""
    return current.filter(in_analysed_years(settings))


def with_parsed_pay(df: DataFrame, columns: tuple[str, ...] = MONEY_COLUMNS) -> DataFrame:
    """Replace the pay and hours text columns present in ``df`` with decimals."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: parse_amount(F.col(c)) for c in present})


def with_tenure(df: DataFrame, settings: PayrollSettings = _DEFAULT) -> DataFrame:
    """Parse agency_start_date in place and add years_of_service."""
    start = parse_start_date(F.col("agency_start_date"), settings)
    return df.withColumn("agency_start_date", start).withColumn(
        "years_of_service", years_of_service(F.col("agency_start_date"), settings)
    )


def with_derived_features(df: DataFrame, settings: PayrollSettings = _DEFAULT) -> DataFrame:
    return df.withColumns(derived_feature_columns(settings))


def parsed_records(current: DataFrame, settings: PayrollSettings = _DEFAULT) -> DataFrame:
    """Current rows with pay parsed, tenure and derived features, before filtering."""
    return with_derived_features(with_tenure(with_parsed_pay(current), settings), settings)


def salary_in_range(settings: PayrollSettings = _DEFAULT, salary: Column | None = None) -> Column:
    s = F.col("base_salary") if salary is None else salary
    return s.isNotNull() & (s > settings.min_salary) & (s < settings.max_salary)


def tenure_in_range(settings: PayrollSettings = _DEFAULT, years: Column | None = None) -> Column:
    y = F.col("years_of_service") if years is None else years
    return y.isNotNull() & (y >= settings.min_years) & (y <= settings.max_years)


def is_valid(settings: PayrollSettings = _DEFAULT) -> Column:
    return salary_in_range(settings) & tenure_in_range(settings)


def valid_records(parsed: DataFrame, settings: PayrollSettings = _DEFAULT) -> DataFrame:
    """Keep salary strictly inside its bounds and tenure inside its bounds, inclusive."""
    return parsed.filter(is_valid(settings))


def fill_defaults(valid: DataFrame, settings: PayrollSettings = _DEFAULT) -> DataFrame:
    """NULL overtime hours and pay become 0, a NULL district 'UNKNOWN'.

    Other pay is not filled, and derived columns are not recomputed.
    """
    zero = F.lit(0).cast("decimal(18,2)")
    return valid.withColumns(
        {
            "ot_hours": F.coalesce(F.col("ot_hours"), zero),
            "total_ot_paid": F.coalesce(F.col("total_ot_paid"), zero),
            "work_location_borough": F.coalesce(
                F.col("work_location_borough"), F.lit(settings.unknown_borough)
            ),
        }
    )


def clean_table(raw: DataFrame, settings: PayrollSettings = _DEFAULT) -> DataFrame:
    """Raw extract rows to the clean, typed, feature-enriched table (lazy)."""
    current = latest_versions(raw)
    parsed = parsed_records(fiscal_year_filter(current, settings), settings)
    return fill_defaults(valid_records(parsed, settings), settings).select(*CLEAN_COLUMNS)


def complete(columns: tuple[str, ...]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def salary_features(clean: DataFrame) -> DataFrame:
    """The salary model's target and inputs, rows with any NULL dropped."""
    return clean.select("record_id", *SALARY_FEATURE_COLUMNS).filter(complete(SALARY_FEATURE_COLUMNS))


def risk_features(clean: DataFrame) -> DataFrame:
    """The risk model's label and inputs, rows with any NULL dropped."""
    return clean.select("record_id", *RISK_FEATURE_COLUMNS).filter(complete(RISK_FEATURE_COLUMNS))


def quarantine(raw: DataFrame, settings: PayrollSettings = _DEFAULT) -> DataFrame:
    """Analysed-year current rows that validation drops, raw text kept, with reasons."""
    current = fiscal_year_filter(latest_versions(raw), settings)
    salary = parse_amount(F.col("base_salary"))
    years = years_of_service(parse_start_date(F.col("agency_start_date"), settings), settings)
    flagged = current.select(
        *RAW_COLUMNS,
        (~salary_in_range(settings, salary)).alias("bad_salary"),
        (~tenure_in_range(settings, years)).alias("bad_tenure"),
    )
    return flagged.filter(F.col("bad_salary") | F.col("bad_tenure"))


# Reference SQL (DuckDB dialect) over a view named pay_records, stating what
# the cleaning flow returns. Tests compare the Spark operators with it.


def _money_sql(c: str) -> str:
    stripped = f"regexp_replace({c}, '[$,]', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({stripped}, '\\s*[-+]?([0-9]+\\.?[0-9]*|\\.[0-9]+)\\s*') "
        f"THEN TRY_CAST({stripped} AS DECIMAL(18,2)) END"
    )


CURRENT_ROWS_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC) AS _rn
  FROM pay_records
) WHERE _rn = 1
"""

PARSED_RECORDS_SQL = f"""
WITH cur AS ({CURRENT_ROWS_SQL}),
typed AS (
  SELECT record_id, source_file, ingested_at, fiscal_year, agency_name, title_description,
         work_location_borough, pay_basis, leave_status,
         CASE WHEN regexp_full_match(agency_start_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
              THEN CAST(try_strptime(agency_start_date, '%m/%d/%Y') AS DATE) END AS agency_start_date,
         {_money_sql('base_salary')} AS base_salary,
         {_money_sql('regular_gross_paid')} AS regular_gross_paid,
         {_money_sql('total_ot_paid')} AS total_ot_paid,
         {_money_sql('total_other_pay')} AS total_other_pay,
         {_money_sql('regular_hours')} AS regular_hours,
         {_money_sql('ot_hours')} AS ot_hours
  FROM cur
),
tenure AS (
  SELECT *, CAST(date_diff('day', agency_start_date, DATE '2025-06-30') AS DOUBLE) / 365.25
            AS years_of_service
  FROM typed
)
SELECT *,
  CAST(base_salary + total_ot_paid + total_other_pay AS DECIMAL(20,2)) AS total_compensation,
  CASE WHEN base_salary > 0 THEN CAST(total_ot_paid AS DOUBLE) / CAST(base_salary AS DOUBLE) * 100
       ELSE 0.0 END AS ot_percentage,
  years_of_service * years_of_service AS years_squared,
  years_of_service * years_of_service * years_of_service AS years_cubed,
  CASE WHEN years_of_service < 2 THEN 1 WHEN years_of_service < 5 THEN 2
       WHEN years_of_service < 10 THEN 3 WHEN years_of_service < 15 THEN 4
       WHEN years_of_service < 20 THEN 5 ELSE 6 END AS seniority_tier,
  CAST(trunc(years_of_service / 10) AS INTEGER) AS service_decade,
  CASE WHEN years_of_service >= 15 THEN 1 ELSE 0 END AS is_senior,
  CASE WHEN ot_hours > 0 THEN 1 ELSE 0 END AS has_ot,
  CASE WHEN ot_hours = 0 THEN 'No OT' WHEN ot_hours < 200 THEN 'Low'
       WHEN ot_hours < 600 THEN 'Medium' ELSE 'High' END AS ot_risk_category,
  CASE WHEN ot_hours >= 600 THEN 1 ELSE 0 END AS at_risk
FROM tenure
"""

YEAR_ROWS_SQL = f"SELECT * FROM ({PARSED_RECORDS_SQL}) WHERE fiscal_year IN (2023, 2024, 2025)"

VALID_RECORDS_SQL = f"""
SELECT * FROM ({YEAR_ROWS_SQL})
WHERE base_salary > 10000 AND base_salary < 500000
  AND years_of_service >= 0 AND years_of_service <= 50
"""

CLEAN_TABLE_SQL = f"""
SELECT record_id, ingested_at, fiscal_year, agency_name, title_description,
       coalesce(work_location_borough, 'UNKNOWN') AS work_location_borough,
       pay_basis, leave_status, agency_start_date, base_salary, regular_gross_paid,
       coalesce(total_ot_paid, 0) AS total_ot_paid, total_other_pay, regular_hours,
       coalesce(ot_hours, 0) AS ot_hours, years_of_service, total_compensation, ot_percentage,
       years_squared, years_cubed, seniority_tier, service_decade, is_senior, has_ot,
       ot_risk_category, at_risk
FROM ({VALID_RECORDS_SQL})
"""

SALARY_FEATURES_SQL = f"""
SELECT record_id, base_salary, fiscal_year, years_of_service, years_squared, years_cubed,
       seniority_tier, service_decade, is_senior, agency_name, work_location_borough,
       title_description, pay_basis, leave_status
FROM ({CLEAN_TABLE_SQL})
WHERE base_salary IS NOT NULL AND fiscal_year IS NOT NULL AND years_of_service IS NOT NULL
  AND years_squared IS NOT NULL AND years_cubed IS NOT NULL AND seniority_tier IS NOT NULL
  AND service_decade IS NOT NULL AND is_senior IS NOT NULL AND agency_name IS NOT NULL
  AND work_location_borough IS NOT NULL AND title_description IS NOT NULL
  AND pay_basis IS NOT NULL AND leave_status IS NOT NULL
"""

RISK_FEATURES_SQL = f"""
SELECT record_id, at_risk, fiscal_year, base_salary, years_of_service, agency_name,
       title_description, work_location_borough, ot_hours, total_ot_paid, ot_risk_category
FROM ({CLEAN_TABLE_SQL})
WHERE at_risk IS NOT NULL AND fiscal_year IS NOT NULL AND base_salary IS NOT NULL
  AND years_of_service IS NOT NULL AND agency_name IS NOT NULL AND title_description IS NOT NULL
  AND work_location_borough IS NOT NULL AND ot_hours IS NOT NULL AND total_ot_paid IS NOT NULL
  AND ot_risk_category IS NOT NULL
"""

FISCAL_YEAR_FILTER_SQL = f"SELECT * FROM ({CURRENT_ROWS_SQL}) WHERE fiscal_year IN (2023, 2024, 2025)"

CLEAN_CURRENCY_SQL = f"""
SELECT record_id, base_salary, regular_gross_paid, total_ot_paid, total_other_pay,
       regular_hours, ot_hours
FROM ({PARSED_RECORDS_SQL})
"""

PARSE_START_DATE_SQL = f"SELECT record_id, agency_start_date FROM ({PARSED_RECORDS_SQL})"

YEARS_OF_SERVICE_SQL = f"SELECT record_id, years_of_service FROM ({PARSED_RECORDS_SQL})"

DERIVED_FEATURES_SQL = f"""
SELECT record_id, total_compensation, ot_percentage, years_squared, years_cubed, seniority_tier,
       service_decade, is_senior, has_ot, ot_risk_category, at_risk
FROM ({PARSED_RECORDS_SQL})
"""

VALID_RECORDS_OUTPUT_SQL = f"SELECT record_id, base_salary, years_of_service FROM ({VALID_RECORDS_SQL})"

FILL_DEFAULTS_SQL = f"""
SELECT record_id, ot_hours, total_ot_paid, work_location_borough FROM ({CLEAN_TABLE_SQL})
"""

QUARANTINE_SQL = f"""
WITH cur AS ({CURRENT_ROWS_SQL}),
p AS (SELECT record_id, base_salary AS s, years_of_service AS y FROM ({PARSED_RECORDS_SQL}))
SELECT cur.*,
       coalesce(NOT (p.s > 10000 AND p.s < 500000), true) AS bad_salary,
       coalesce(NOT (p.y >= 0 AND p.y <= 50), true) AS bad_tenure
FROM cur JOIN p USING (record_id)
WHERE cur.fiscal_year IN (2023, 2024, 2025)
  AND (coalesce(NOT (p.s > 10000 AND p.s < 500000), true)
       OR coalesce(NOT (p.y >= 0 AND p.y <= 50), true))
"""
