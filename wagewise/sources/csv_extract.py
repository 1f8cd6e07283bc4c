"""Payroll extract CSV files: delivered header names, bound by name on read.

Every value round-trips exactly: quotes are escaped by doubling, NULL is
written as nothing and the empty string as "", and timestamps keep their
microseconds and UTC offset. Columns are bound by header name, never by
position, so files may list their columns in any order.
"""

from __future__ import annotations

import functools
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Header text of each column in a delivered extract.
EXTRACT_HEADERS = {
    "record_id": "record_id",
    "source_file": "source_file",
    "ingested_at": "ingested_at",
    "fiscal_year": "Fiscal Year",
    "agency_name": "Agency Name",
    "title_description": "Title Description",
    "work_location_borough": "Work Location Borough",
    "pay_basis": "Pay Basis",
    "leave_status": "Leave Status as of June 30",
    "agency_start_date": "Agency Start Date",
    "base_salary": "Base Salary",
    "regular_gross_paid": "Regular Gross Paid",
    "total_ot_paid": "Total OT Paid",
    "total_other_pay": "Total Other Pay",
    "regular_hours": "Regular Hours",
    "ot_hours": "OT Hours",
}

TYPES = {"record_id": "bigint", "fiscal_year": "int"}
# Headers read at the same time.
HEADER_READS = 16
_MARKS = str.maketrans("", "", '"\ufeff\r')
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    # Written NULLs are unquoted empty fields and empty strings are "". On read,
    # a nullValue that never occurs in text keeps the two apart.
    "nullValue": "\u0001",
    "timestampFormat": TIMESTAMP_FORMAT,
    # Leading and trailing spaces are part of the delivered text.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class MissingColumnsError(ValueError):
    pass


def write_extract_csv(df: DataFrame, path: str, column_order: list[str] | None = None) -> None:
    """Write rows as extract CSV files with the delivered header names."""
    order = column_order or list(EXTRACT_HEADERS)
    out = df.select(
        *[
            (
                F.date_format(F.col(c), TIMESTAMP_FORMAT) if c == "ingested_at" else F.col(c).cast("string")
            ).alias(EXTRACT_HEADERS[c])
            for c in order
        ]
    )
    writer = out.write
    for key, value in _CSV_OPTIONS.items():
        if key not in ("timestampFormat", "nullValue"):
            writer = writer.option(key, value)
    writer.option("quoteAll", "false").csv(path)


def _header(spark: SparkSession, file: str) -> str | None:
    """The file's first line with text; Spark stops reading there."""
    first = spark.read.text(file).where("trim(value) != ''").take(1)
    return first[0]["value"] if first else None


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files under ``path``, those with the same header line together; files without text are left out."""
    files = sorted(map(unquote, spark.read.text(path).inputFiles()))
    with ThreadPoolExecutor(HEADER_READS) as pool:
        headers = dict(zip(files, pool.map(lambda file: _header(spark, file), files), strict=True))
    groups: dict[str, list[str]] = {}
    for file, header in headers.items():
        if header is None:
            continue
        if set(EXTRACT_HEADERS.values()) - set(header.translate(_MARKS).split(",")):
            raise MissingColumnsError(f"file without all extract columns in its header: {file}")
        groups.setdefault(header, []).append(file)
    if not groups:
        raise MissingColumnsError(f"no file with a header under {path}")
    return list(groups.values())


def read_extract_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read extract CSV files, each by its own header, into typed columns.

    Files may list their columns in different orders. A file that lacks one is an
    error. ``multi_line`` allows line breaks in quoted text; a file is then read
    by one task.
    """
    parts = []
    for files in _files_by_header(spark, path):
        reader = spark.read.option("inferSchema", "false").option("multiLine", multi_line)
        for key, value in _CSV_OPTIONS.items():
            if key != "timestampFormat":
                reader = reader.option(key, value)
        parts.append(_typed(reader.csv(files)))
    return functools.reduce(DataFrame.unionByName, parts)


def _typed(raw: DataFrame) -> DataFrame:
    cols = []
    for name, header in EXTRACT_HEADERS.items():
        c = F.col(f"`{header}`")
        # Malformed text reads as NULL rather than failing the whole read.
        if name == "ingested_at":
            c = F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT))
        elif name in TYPES:
            c = c.try_cast(TYPES[name])
        cols.append(c.alias(name))
    return raw.select(*cols)
