"""Workforce pay analytics on Spark.

Cleans raw payroll extract rows, derives tenure and overtime features,
summarises them, trains salary and overtime-risk models with MLlib and
evaluates their predictions. Every step is a DataFrame transformation, so the
rows stay distributed from the scan to the written outputs.
"""

from wagewise.settings import (
    GateSettings,
    PayrollSettings,
    RiskModelParams,
    SalaryModelParams,
    SplitSettings,
)

__all__ = [
    "GateSettings",
    "PayrollSettings",
    "RiskModelParams",
    "SalaryModelParams",
    "SplitSettings",
]
