"""Plan shapes: one shuffle for cleaning, no Python in the SQL plans, pruned scans."""

from __future__ import annotations

from wagewise.operators import summaries
from wagewise.plans import reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_table_has_one_shuffle_and_no_python(spark, sf001):
    text = plan(reports.salary_features(spark, sf001))
    assert text.count("Exchange hashpartitioning(record_id") == 1
    assert "Python" not in text and "BatchEvalPython" not in text


def test_summary_scan_reads_only_needed_columns(spark, sf001):
    df = reports.records_by_year(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<record_id:bigint,ingested_at:timestamp,fiscal_year:int>" in text


def test_reports_are_lazy_and_python_free(spark, sf001):
    for name in ("numeric_summary", "roc_curve", "delivery_audit", "salary_by_borough", "threshold_table"):
        text = plan(getattr(reports, name)(spark, sf001))
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text, name
    assert summaries.SUMMARY_COLUMNS == ("base_salary", "years_of_service", "ot_hours", "total_ot_paid")
