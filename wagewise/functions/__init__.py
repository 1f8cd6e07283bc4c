"""Column expressions: parsing, derived features and numeric helpers.

Everything here builds a ``Column`` from built-in Spark SQL functions, so it
runs inside whole-stage generated code with no Python on the executors.
"""

from wagewise.functions.features import (
    at_risk,
    derived_feature_columns,
    has_ot,
    is_senior,
    ot_percentage,
    ot_risk_category,
    seniority_tier,
    service_decade,
    total_compensation,
    years_of_service,
)
from wagewise.functions.numeric import round_half_away, safe_ratio
from wagewise.functions.parsing import MONEY_COLUMNS, parse_amount, parse_start_date, utc_day

__all__ = [
    "MONEY_COLUMNS",
    "at_risk",
    "derived_feature_columns",
    "has_ot",
    "is_senior",
    "ot_percentage",
    "ot_risk_category",
    "parse_amount",
    "parse_start_date",
    "round_half_away",
    "safe_ratio",
    "seniority_tier",
    "service_decade",
    "total_compensation",
    "utc_day",
    "years_of_service",
]
