"""Business rules and model parameters, passed explicitly as frozen dataclasses."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class PayrollSettings:
    """Rules of the cleaning flow.

    The analysed fiscal years, the date tenure is measured at, the validity
    bounds for salary (exclusive) and tenure (inclusive), the overtime-hour
    thresholds and the tenure tier edges are the published analysis rules.
    """

    fiscal_years: tuple[int, ...] = (2023, 2024, 2025)
    reference_date: str = "2025-06-30"
    min_salary: int = 10000
    max_salary: int = 500000
    min_years: float = 0.0
    max_years: float = 50.0
    # Overtime hours: below `ot_low` is "Low", below `ot_high` is "Medium", and
    # `ot_high` or more marks a record as at risk.
    ot_low: float = 200.0
    ot_high: float = 600.0
    # Seniority tiers 1..5 are the years of service below each edge; 6 is the rest.
    tier_edges: tuple[float, ...] = (2.0, 5.0, 10.0, 15.0, 20.0)
    senior_years: float = 15.0
    days_per_year: float = 365.25
    date_pattern: str = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
    date_format: str = "MM/dd/yyyy"
    top_agencies: int = 15
    top_titles: int = 30
    other_label: str = "OTHER"
    unknown_borough: str = "UNKNOWN"


@dataclass(frozen=True)
class AnnualPaySettings:
    """What an hourly or daily rate is multiplied by to give a year's pay."""

    hours_per_year: int = 2080
    days_per_year: int = 260


@dataclass(frozen=True)
class SplitSettings:
    test_fraction: float = 0.2
    seed: int = 42


@dataclass(frozen=True)
class SalaryModelParams:
    """Boosted regression trees for base salary."""

    max_iter: int = 300
    max_depth: int = 6
    step_size: float = 0.05
    subsampling_rate: float = 0.8
    feature_subset_strategy: str = "0.6"
    min_instances_per_node: int = 3
    max_bins: int = 32
    seed: int = 42
    checkpoint_interval: int = 10


@dataclass(frozen=True)
class BoostingParams:
    """Boosted regression trees with penalties: gamma per split, l1 and l2 on leaf values."""

    trees: int = 300
    max_depth: int = 6
    step_size: float = 0.05
    row_sample: float = 0.8
    column_sample: float = 0.6
    min_rows: int = 3
    gamma: float = 0.0
    l1: float = 0.0
    l2: float = 0.0
    max_bins: int = 32
    seed: int = 42


@dataclass(frozen=True)
class RiskModelParams:
    """Class-weighted random forest for the overtime-risk flag."""

    num_trees: int = 200
    max_depth: int = 15
    min_instances_per_node: int = 5
    feature_subset_strategy: str = "sqrt"
    max_bins: int = 32
    seed: int = 42


@dataclass(frozen=True)
class GateSettings:
    """Acceptance thresholds; a failed gate is reported, never raised."""

    min_r2: float = 0.60
    max_r2_gap: float = 0.05
    min_recall: float = 0.50


# Numeric inputs of each model, in vector order, and its category inputs.
SALARY_NUMERIC = (
    "fiscal_year",
    "years_of_service",
    "years_squared",
    "years_cubed",
    "seniority_tier",
    "service_decade",
    "is_senior",
)
SALARY_CATEGORICAL = (
    "agency_name",
    "work_location_borough",
    "title_description",
    "pay_basis",
    "leave_status",
)
RISK_NUMERIC = ("fiscal_year", "base_salary", "years_of_service")
RISK_CATEGORICAL = ("agency_name", "title_description", "work_location_borough")
# Overtime columns excluded from the risk model: they determine its label.
RISK_LEAKY = ("ot_hours", "total_ot_paid", "ot_risk_category")


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns of a feature table feed a model, and its label."""

    label: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    collapsed: tuple[str, ...] = ("agency_name", "title_description")
    excluded: tuple[str, ...] = field(default_factory=tuple)


SALARY_SPEC = FeatureSpec(label="base_salary", numeric=SALARY_NUMERIC, categorical=SALARY_CATEGORICAL)
ANNUAL_SPEC = FeatureSpec(label="annual_salary", numeric=SALARY_NUMERIC, categorical=SALARY_CATEGORICAL)
# Titles as a number, their mean salary.
FULL_TITLE_SPEC = FeatureSpec(
    label="base_salary",
    numeric=(*SALARY_NUMERIC, "title_description_pay"),
    categorical=tuple(c for c in SALARY_CATEGORICAL if c != "title_description"),
)
RISK_SPEC = FeatureSpec(
    label="at_risk", numeric=RISK_NUMERIC, categorical=RISK_CATEGORICAL, excluded=RISK_LEAKY
)
