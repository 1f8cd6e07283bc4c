"""Batch reports over a folder of payroll tables.

Each function takes a SparkSession and the folder holding the tables and
returns a lazy DataFrame; nothing runs until the caller acts on it. The clean
table is re-derived lazily inside each plan (one shuffle on record_id), so a
report is one Spark job reading only the columns it needs. Reports over the clean
table also take the one that ``clean_payroll`` has stored, as ``table``; they then
read that alone, without a shuffle on record_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewise.operators import cleaning, deliveries, evaluation, importance, quality, summaries
from wagewise.settings import PayrollSettings
from wagewise.sources.tables import read_table

_DEFAULT = PayrollSettings()


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pay_records")


def _clean(
    spark: SparkSession, folder: str, settings: PayrollSettings = _DEFAULT, table: DataFrame | None = None
) -> DataFrame:
    return table if table is not None else cleaning.clean_table(_raw(spark, folder), settings)


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.latest_versions(_raw(spark, folder))


def _parsed_current(spark: SparkSession, folder: str, settings: PayrollSettings = _DEFAULT) -> DataFrame:
    return cleaning.parsed_records(_current(spark, folder), settings)


# Cleaning steps, each over every current record unless stated.


def fiscal_year_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows (latest version per record) of the analysed fiscal years, raw columns unchanged."""
    return cleaning.fiscal_year_filter(_current(spark, folder)).select(*cleaning.RAW_COLUMNS)


def clean_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Pay and hours text of every current record parsed to decimal(18,2); unreadable text is NULL."""
    current = cleaning.with_parsed_pay(_current(spark, folder))
    return current.select("record_id", *cleaning.MONEY_COLUMNS)


def parse_start_date(spark: SparkSession, folder: str) -> DataFrame:
    """Agency start date of every current record, read strictly as MM/dd/yyyy."""
    return cleaning.with_tenure(_current(spark, folder)).select("record_id", "agency_start_date")


def years_of_service(spark: SparkSession, folder: str) -> DataFrame:
    """Years of service of every current record at the reference date."""
    return cleaning.with_tenure(_current(spark, folder)).select("record_id", "years_of_service")


def derived_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compensation, overtime and tenure features of every current record, before filtering or filling."""
    return _parsed_current(spark, folder).select("record_id", *cleaning.DERIVED_COLUMNS)


def valid_records(spark: SparkSession, folder: str) -> DataFrame:
    """Analysed-year records whose salary and tenure are present and within bounds."""
    year_rows = cleaning.fiscal_year_filter(_parsed_current(spark, folder))
    return cleaning.valid_records(year_rows).select("record_id", "base_salary", "years_of_service")


def fill_defaults(spark: SparkSession, folder: str, table: DataFrame | None = None) -> DataFrame:
    """Overtime hours and pay, and work location, of the valid records after filling NULLs."""
    return _clean(spark, folder, table=table).select("record_id", "ot_hours", "total_ot_paid", "work_location_borough")


def salary_features(spark: SparkSession, folder: str, table: DataFrame | None = None) -> DataFrame:
    """The salary model's target and inputs from the clean table, incomplete rows dropped."""
    return cleaning.salary_features(_clean(spark, folder, table=table))


def risk_features(spark: SparkSession, folder: str, table: DataFrame | None = None) -> DataFrame:
    """The risk model's label and inputs from the clean table, incomplete rows dropped."""
    return cleaning.risk_features(_clean(spark, folder, table=table))


# Audit counts and summaries.


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts at each stage of the cleaning flow, in one row."""
    return summaries.stage_counts(_raw(spark, folder))


def records_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Analysed-year records per fiscal year, before validation."""
    current = _raw(spark, folder).select("record_id", "ingested_at", "fiscal_year")
    return summaries.records_by_year(cleaning.fiscal_year_filter(cleaning.latest_versions(current)))


def removal_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Records removed by validation, in count and percent."""
    year_rows = cleaning.fiscal_year_filter(_parsed_current(spark, folder))
    return summaries.removal_audit(year_rows)


def class_distribution(spark: SparkSession, folder: str, table: DataFrame | None = None) -> DataFrame:
    """Risk feature rows per overtime-risk class."""
    return summaries.class_distribution(risk_features(spark, folder, table))


def numeric_summary(spark: SparkSession, folder: str, table: DataFrame | None = None) -> DataFrame:
    """Exact count, mean, deviation, extremes and quartiles of salary, tenure and overtime."""
    return summaries.numeric_summary(_clean(spark, folder, table=table))


def numeric_summary_approx(spark: SparkSession, folder: str, table: DataFrame | None = None) -> DataFrame:
    """As numeric_summary, with quartiles of bounded rank error and bounded memory."""
    return summaries.numeric_summary_approx(_clean(spark, folder, table=table))


def salary_by_borough(spark: SparkSession, folder: str, table: DataFrame | None = None) -> DataFrame:
    """Count and mean salary per work location, the ten highest means."""
    return summaries.salary_by_borough(_clean(spark, folder, table=table))


def top_agencies(spark: SparkSession, folder: str, table: DataFrame | None = None) -> DataFrame:
    """The ten agencies with the most clean rows."""
    return summaries.top_agencies(_clean(spark, folder, table=table))


def agency_salary_share(spark: SparkSession, folder: str, table: DataFrame | None = None) -> DataFrame:
    """Each agency's share of rows and of total base salary."""
    return summaries.agency_salary_share(_clean(spark, folder, table=table))


def ot_by_agency_year(spark: SparkSession, folder: str, table: DataFrame | None = None) -> DataFrame:
    """Overtime hours, pay and at-risk share per agency and fiscal year."""
    return summaries.ot_by_agency_year(_clean(spark, folder, table=table))


def risk_rate_by_tier(spark: SparkSession, folder: str, table: DataFrame | None = None) -> DataFrame:
    """At-risk share and mean overtime per seniority tier and agency."""
    return summaries.risk_rate_by_tier(_clean(spark, folder, table=table))


def salary_by_tenure_year(spark: SparkSession, folder: str, table: DataFrame | None = None) -> DataFrame:
    """Mean, lowest and highest salary per whole year of service."""
    return summaries.salary_by_tenure_year(_clean(spark, folder, table=table))


def approx_salary_quantiles(spark: SparkSession, folder: str, table: DataFrame | None = None) -> DataFrame:
    """Approximate salary deciles 1, 5 and 9 per work location."""
    return summaries.approx_salary_quantiles(_clean(spark, folder, table=table))


def approx_distinct_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and approximate distinct titles per agency over all extract rows."""
    return summaries.approx_distinct_titles(_raw(spark, folder))


# Delivery audits.


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract file: rows, distinct rows, records, arrival span and re-deliveries."""
    return deliveries.delivery_audit(_raw(spark, folder))


def record_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Records delivered with changed values, with first and latest salary and overtime text."""
    return deliveries.record_corrections(_raw(spark, folder))


def late_arrivals_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Days from each fiscal year's close to the arrival of its records."""
    return deliveries.late_arrivals_by_year(_raw(spark, folder))


# Evaluation of exported predictions.


def _salary_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "salary_scores")


def _risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "risk_scores")


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Train and test R-squared, test RMSE and MAE of exported salary predictions."""
    return evaluation.regression_metrics(_salary_scores(spark, folder))


def regression_gates(spark: SparkSession, folder: str) -> DataFrame:
    """Overfitting and acceptance flags of exported salary predictions."""
    return evaluation.regression_gates(regression_metrics(spark, folder))


def prediction_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Ten test salary predictions with signed and percent error."""
    return evaluation.prediction_errors(_salary_scores(spark, folder))


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of exported risk predictions."""
    return evaluation.classification_metrics(_risk_scores(spark, folder))


def recall_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Acceptance flag for the risk classifier's recall."""
    return evaluation.recall_gate(classification_metrics(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Test risk predictions by actual and predicted class, all four cells."""
    return evaluation.confusion_matrix(_risk_scores(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and averages."""
    return evaluation.classification_report(_risk_scores(spark, folder))


def actual_vs_predicted(spark: SparkSession, folder: str) -> DataFrame:
    """Test salary pairs with their shared plotting range and R-squared."""
    return evaluation.actual_vs_predicted(_salary_scores(spark, folder))


def residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Residual of each test salary prediction against its predicted value."""
    return evaluation.residuals(_salary_scores(spark, folder))


def residual_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Test salary residuals counted in fifty equal-width bins."""
    return evaluation.residual_histogram(_salary_scores(spark, folder))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """False and true positive rates of the risk classifier at each score threshold."""
    return evaluation.roc_curve(_risk_scores(spark, folder))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact area under the risk classifier's ROC curve."""
    return evaluation.roc_auc(_risk_scores(spark, folder))


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Area under the ROC curve from binned scores, within a small absolute error."""
    return evaluation.approx_roc_auc(_risk_scores(spark, folder))


def threshold_table(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts, precision and recall at every distinct score threshold."""
    return evaluation.threshold_table(_risk_scores(spark, folder))


def metric_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Both models' headline metrics in one long table."""
    return evaluation.metric_comparison(
        regression_metrics(spark, folder), classification_metrics(spark, folder)
    )


def underpayment_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Scored records paid at least twice the typical error below their prediction."""
    return evaluation.underpayment_audit(_salary_scores(spark, folder))


def underpayment_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Share of scored records flagged as underpaid, per work location."""
    current = _current(spark, folder).select("record_id", "ingested_at", "work_location_borough")
    return evaluation.underpayment_by_borough(_salary_scores(spark, folder), current)


def error_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Salary model test error and bias per work location."""
    current = _current(spark, folder).select("record_id", "ingested_at", "work_location_borough")
    return evaluation.error_by_borough(_salary_scores(spark, folder), current)


def balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class training weights that balance the risk classes."""
    train = _risk_scores(spark, folder).filter(F.col("split") == "train")
    return evaluation.balanced_class_weights(train)


# Importance tables of training runs.


def _weights(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feature_weights")


def top_features(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen most important features of each training run."""
    return importance.top_features(_weights(spark, folder))


def importance_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's feature importances summed into the reported feature groups."""
    return importance.importance_by_category(_weights(spark, folder))


def salary_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly tenure, location and agency drive each salary model run."""
    return importance.salary_drivers(_weights(spark, folder))


def risk_factors(spark: SparkSession, folder: str) -> DataFrame:
    """The three leading features of each risk model run, tagged by kind."""
    return importance.risk_factors(_weights(spark, folder))


# Data-quality views.


def text_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Agencies, titles and districts delivered in more than one spelling."""
    return quality.text_variants(_current(spark, folder))


def pay_basis_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per year and pay basis, records below the salary floor, above the cap, and valid."""
    return quality.pay_basis_mix(_parsed_current(spark, folder))
