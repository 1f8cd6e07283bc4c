"""Tenure and overtime features of a payroll record.

A comparison with NULL is false, so a NULL tenure lands in the last tier and a
NULL overtime figure in the 'High' category, while the 0/1 flags stay 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagewise.settings import PayrollSettings

_DEFAULT = PayrollSettings()


def years_of_service(start_date: Column, settings: PayrollSettings = _DEFAULT) -> Column:
    """Days from the start date to the reference date, over 365.25, as a double."""
    days = F.datediff(F.lit(settings.reference_date).cast("date"), start_date)
    return days.cast("double") / F.lit(settings.days_per_year)


def total_compensation(base: Column, ot_paid: Column, other: Column) -> Column:
    return base + ot_paid + other


def ot_percentage(ot_paid: Column, base: Column) -> Column:
    return F.when(base > 0, ot_paid.cast("double") / base.cast("double") * 100).otherwise(F.lit(0.0))


def seniority_tier(years: Column, settings: PayrollSettings = _DEFAULT) -> Column:
    expr = None
    for tier, edge in enumerate(settings.tier_edges, start=1):
        expr = F.when(years < edge, tier) if expr is None else expr.when(years < edge, tier)
    return expr.otherwise(len(settings.tier_edges) + 1)


def service_decade(years: Column) -> Column:
    """Years / 10 truncated toward zero."""
    return (years / 10).cast("int")


def is_senior(years: Column, settings: PayrollSettings = _DEFAULT) -> Column:
    return F.when(years >= settings.senior_years, 1).otherwise(0)


def has_ot(hours: Column) -> Column:
    return F.when(hours > 0, 1).otherwise(0)


def ot_risk_category(hours: Column, settings: PayrollSettings = _DEFAULT) -> Column:
    return (
        F.when(hours == 0, "No OT")
        .when(hours < settings.ot_low, "Low")
        .when(hours < settings.ot_high, "Medium")
        .otherwise("High")
    )


def at_risk(hours: Column, settings: PayrollSettings = _DEFAULT) -> Column:
    return F.when(hours >= settings.ot_high, 1).otherwise(0)


def derived_feature_columns(settings: PayrollSettings = _DEFAULT) -> dict[str, Column]:
    """The eleven derived columns over parsed pay columns and years_of_service."""
    y = F.col("years_of_service")
    hours = F.col("ot_hours")
    return {
        "total_compensation": total_compensation(
            F.col("base_salary"), F.col("total_ot_paid"), F.col("total_other_pay")
        ),
        "ot_percentage": ot_percentage(F.col("total_ot_paid"), F.col("base_salary")),
        "years_squared": y * y,
        "years_cubed": y * y * y,
        "seniority_tier": seniority_tier(y, settings),
        "service_decade": service_decade(y),
        "is_senior": is_senior(y, settings),
        "has_ot": has_ot(hours),
        "ot_risk_category": ot_risk_category(hours, settings),
        "at_risk": at_risk(hours, settings),
    }
