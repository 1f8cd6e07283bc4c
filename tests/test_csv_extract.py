"""Extract CSV files round-trip every value and bind columns by header name."""

from __future__ import annotations

import pytest

from tests.test_boundaries import RAW_SCHEMA, raw_row
from wagewise.sources.csv_extract import (
    EXTRACT_HEADERS,
    MissingColumnsError,
    read_extract_csv,
    write_extract_csv,
)


def test_round_trip_odd_text(spark, scratch):
    rows = [
        raw_row(1, borough=None),
        raw_row(2, borough=""),
        raw_row(3, borough=' "QUOTED", with comma '),
        raw_row(4, borough="back\\slash  double  space é"),
        raw_row(5, borough="line\nbreak"),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    write_extract_csv(df, f"{scratch}/csv", column_order=list(reversed(list(EXTRACT_HEADERS))))
    back = read_extract_csv(spark, f"{scratch}/csv", multi_line=True)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_missing_header_column_is_rejected(spark, scratch):
    df = spark.createDataFrame([raw_row(1)], RAW_SCHEMA)
    write_extract_csv(df, f"{scratch}/csv", column_order=[c for c in EXTRACT_HEADERS if c != "ot_hours"])
    with pytest.raises(MissingColumnsError):
        read_extract_csv(spark, f"{scratch}/csv")


def test_files_with_different_column_orders(spark, scratch):
    df = spark.createDataFrame([raw_row(1), raw_row(2, borough="QUEENS")], RAW_SCHEMA).coalesce(1)
    write_extract_csv(df.where("record_id = 1"), f"{scratch}/csv/a")
    write_extract_csv(df.where("record_id = 2"), f"{scratch}/csv/b", column_order=list(reversed(list(EXTRACT_HEADERS))))
    back = read_extract_csv(spark, f"{scratch}/csv/*")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
