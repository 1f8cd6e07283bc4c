"""Numeric helpers shared by summaries and metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(c: Column, places: int) -> Column:
    """Round a double half away from zero, with the decimal scale as the tie rule.

    Going through a decimal makes 1.005 round to 1.01 the way the digits read,
    rather than by its nearest binary value.
    """
    return F.round(c.cast("decimal(38,10)"), places).cast("double")


def safe_ratio(num: Column, den: Column, zero: float | None = None) -> Column:
    """num / den as a double; ``zero`` (default NULL) when den is 0 or NULL."""
    value = F.try_divide(num.cast("double"), den.cast("double"))
    return value if zero is None else F.coalesce(value, F.lit(zero))
