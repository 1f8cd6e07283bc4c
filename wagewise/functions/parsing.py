"""Parsing of the text fields of a payroll extract."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagewise.settings import PayrollSettings

# The six pay and hours columns delivered as text such as "$81,250.00".
MONEY_COLUMNS = (
    "base_salary",
    "regular_gross_paid",
    "total_ot_paid",
    "total_other_pay",
    "regular_hours",
    "ot_hours",
)

MONEY_TYPE = "decimal(18,2)"


def parse_amount(c: Column | str) -> Column:
    """Strip every '$' and ',' and read the rest as decimal(18,2).

    A leading minus stays ("-$5.00" is -5.00). Text that is then not a plain
    number ("N/A", "NaN", "", "($5.00)") and NULL give NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    stripped = F.regexp_replace(c, r"[$,]", "")
    plain = stripped.rlike(r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$")
    return F.when(plain, stripped.try_cast(MONEY_TYPE))


def parse_start_date(c: Column | str, settings: PayrollSettings = PayrollSettings()) -> Column:
    """Read strictly as MM/dd/yyyy; impossible dates and other forms give NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(settings.date_pattern), F.try_to_date(c, settings.date_format))


def utc_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
