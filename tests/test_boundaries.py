"""Boundary values of parsing, tenure, overtime and validation, on rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wagewise.functions import parse_amount, parse_start_date
from wagewise.operators import cleaning

RAW_SCHEMA = (
    "record_id bigint, source_file string, ingested_at timestamp, fiscal_year int, agency_name string, "
    "title_description string, work_location_borough string, pay_basis string, leave_status string, "
    "agency_start_date string, base_salary string, regular_gross_paid string, total_ot_paid string, "
    "total_other_pay string, regular_hours string, ot_hours string"
)
T0 = dt.datetime(2024, 8, 1, 12, 0, 0)


def raw_row(record_id, salary="$50,000.00", start="01/15/2010", ot="0.00", year=2024, borough="EASTMOOR",
            at=T0, ot_paid="$0.00", other="$0.00"):
    return (record_id, "payroll_test.csv", at, year, "AGENCY A", "CLERK", borough, "per Annum", "ACTIVE",
            start, salary, "$1.00", ot_paid, other, "1,800.00", ot)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("$10,000.00", Decimal("10000.00")),
        ("$499,999.99", Decimal("499999.99")),
        ("-$5.00", Decimal("-5.00")),
        ("$-0.00", Decimal("0.00")),
        ("1,820.50", Decimal("1820.50")),
        ("($5.00)", None),
        ("N/A", None),
        ("NaN", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_amount(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_amount(F.col("t")).alias("v")).first()["v"]
    assert got == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("03/05/2019", dt.date(2019, 3, 5)),
        ("02/30/2019", None),
        ("2019-03-05", None),
        ("3/5/2019", None),
        (" 03/05/2019", None),
        (None, None),
    ],
)
def test_parse_start_date_is_strict(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_start_date(F.col("t")).alias("d")).first()["d"]
    assert got == expected


# Start date, tier, decade, senior flag, passes validation (tenure at 2025-06-30).
TENURE_CASES = [
    ("07/01/2025", 1, 0, 0, False),
    ("06/30/2025", 1, 0, 0, True),
    ("07/01/2023", 1, 0, 0, True),
    ("06/30/2023", 2, 0, 0, True),
    ("06/29/2020", 3, 0, 0, True),
    ("06/30/2015", 4, 1, 0, True),
    ("06/30/2010", 5, 1, 1, True),
    ("06/30/2005", 6, 2, 1, True),
    ("07/01/1975", 6, 4, 1, True),
    ("06/30/1975", 6, 5, 1, False),
    ("02/30/2020", 6, None, 0, False),
]


def test_tenure_tiers_and_validity(spark):
    rows = [raw_row(i, start=s) for i, (s, *_rest) in enumerate(TENURE_CASES)]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    parsed = {r["record_id"]: r for r in cleaning.parsed_records(raw).collect()}
    valid = {r["record_id"] for r in cleaning.clean_table(raw).collect()}
    for i, (_, tier, decade, senior, passes) in enumerate(TENURE_CASES):
        r = parsed[i]
        assert (r["seniority_tier"], r["service_decade"], r["is_senior"]) == (tier, decade, senior), TENURE_CASES[i]
        assert (i in valid) == passes, TENURE_CASES[i]


# OT hours text, has_ot, category, at_risk before filling.
OT_CASES = [
    (None, 0, "High", 0),
    ("-8.00", 0, "Low", 0),
    ("0.00", 0, "No OT", 0),
    ("0.01", 1, "Low", 0),
    ("199.99", 1, "Low", 0),
    ("200.00", 1, "Medium", 0),
    ("599.99", 1, "Medium", 0),
    ("600.00", 1, "High", 1),
]


def test_overtime_features_before_filling(spark):
    raw = spark.createDataFrame([raw_row(i, ot=h) for i, (h, *_r) in enumerate(OT_CASES)], RAW_SCHEMA)
    clean = {r["record_id"]: r for r in cleaning.clean_table(raw).collect()}
    for i, (_, has_ot, category, risk) in enumerate(OT_CASES):
        r = clean[i]
        assert (r["has_ot"], r["ot_risk_category"], r["at_risk"]) == (has_ot, category, risk)
    # The NULL hours row is filled with 0 after its features were derived.
    assert clean[0]["ot_hours"] == Decimal("0.00")


@pytest.mark.parametrize(
    "salary, passes",
    [("$10,000.00", False), ("$10,000.01", True), ("$499,999.99", True), ("$500,000.00", False),
     ("-$5.00", False), ("N/A", False)],
)
def test_salary_bounds(spark, salary, passes):
    raw = spark.createDataFrame([raw_row(1, salary=salary)], RAW_SCHEMA)
    assert (cleaning.clean_table(raw).count() == 1) == passes


def test_latest_version_wins_and_copies_count_once(spark):
    later = T0 + dt.timedelta(days=30)
    rows = [
        raw_row(1, salary="$50,000.00"),
        raw_row(1, salary="$50,000.00"),
        raw_row(1, salary="$60,000.00", at=later),
        raw_row(2, salary="$70,000.00", year=None),
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    current = {r["record_id"]: r for r in cleaning.latest_versions(raw).collect()}
    assert current[1]["base_salary"] == "$60,000.00"
    assert len(current) == 2
    assert [r["record_id"] for r in cleaning.fiscal_year_filter(cleaning.latest_versions(raw)).collect()] == [1]


def test_fill_defaults_keeps_blank_text_and_other_pay(spark):
    rows = [raw_row(1, borough=None, ot_paid=None, other=None), raw_row(2, borough="")]
    clean = {r["record_id"]: r for r in cleaning.clean_table(spark.createDataFrame(rows, RAW_SCHEMA)).collect()}
    assert clean[1]["work_location_borough"] == "UNKNOWN"
    assert clean[1]["total_ot_paid"] == Decimal("0.00")
    assert clean[1]["total_other_pay"] is None
    assert clean[1]["total_compensation"] is None
    assert clean[2]["work_location_borough"] == ""


def test_quarantine_and_clean_partition_the_year_rows(spark):
    rows = [raw_row(1), raw_row(2, salary="N/A"), raw_row(3, start="07/01/2025"), raw_row(4, salary="$9.00",
            start="bad"), raw_row(5, year=2021)]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    flags = {r["record_id"]: (r["bad_salary"], r["bad_tenure"]) for r in cleaning.quarantine(raw).collect()}
    assert flags == {2: (True, False), 3: (False, True), 4: (True, True)}
    assert [r["record_id"] for r in cleaning.clean_table(raw).collect()] == [1]
