"""Empty inputs, absent columns, constant features and small encoding examples."""

from __future__ import annotations

import math

import pytest

from tests.test_boundaries import RAW_SCHEMA, raw_row
from wagewise.operators import cleaning, encoding, evaluation, summaries
from wagewise.settings import PayrollSettings

SALARY_SCHEMA = "record_id bigint, split string, actual double, predicted double"
RISK_SCHEMA = "record_id bigint, split string, actual int, probability double, predicted int"


def test_empty_tables(spark):
    raw = spark.createDataFrame([], RAW_SCHEMA)
    assert cleaning.clean_table(raw).count() == 0
    counts = summaries.stage_counts(raw).first()
    assert (counts["raw_rows"], counts["current_rows"], counts["clean_rows"]) == (0, 0, 0)
    audit = summaries.removal_audit(cleaning.parsed_records(raw)).first()
    assert audit["rows_before"] == 0 and audit["pct_removed"] is None
    rows = {r["column_name"]: r for r in summaries.numeric_summary(cleaning.clean_table(raw)).collect()}
    assert set(rows) == set(summaries.SUMMARY_COLUMNS)
    assert all(r["count"] == 0 and r["mean"] is None and r["q50"] is None for r in rows.values())

    scores = spark.createDataFrame([], SALARY_SCHEMA)
    m = evaluation.regression_metrics(scores).first()
    assert m["test_r2"] is None and m["test_mae"] is None
    assert evaluation.residual_histogram(scores).count() == 0
    risk = spark.createDataFrame([], RISK_SCHEMA)
    assert sorted(r["n"] for r in evaluation.confusion_matrix(risk).collect()) == [0, 0, 0, 0]
    assert evaluation.roc_curve(risk).count() == 0
    assert evaluation.roc_auc(risk).first()["auc"] is None
    assert evaluation.classification_metrics(risk).first()["test_accuracy"] is None


def test_absent_pay_columns_are_skipped(spark):
    df = spark.createDataFrame([("$5.00", "x")], "base_salary string, other string")
    out = cleaning.with_parsed_pay(df).first()
    assert float(out["base_salary"]) == 5.0 and out["other"] == "x"


def test_standard_scale_population_deviation_and_constant_column(spark):
    df = spark.createDataFrame([(i, float(i), 7.0) for i in (1, 2, 3, 4)], "record_id bigint, x double, c double")
    rows = {r["record_id"]: r for r in encoding.standard_scale(df, ("x", "c")).collect()}
    assert rows[1]["x"] == pytest.approx((1 - 2.5) / 1.118033988749895)
    assert all(r["c"] == 0.0 for r in rows.values())


def test_one_hot_drops_first_level_in_code_point_order(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, "C")], "record_id bigint, v string")
    cells = {(r["record_id"], r["feature"]) for r in encoding.one_hot_encode(df, ("v",)).collect()}
    assert cells == {(1, "v_b"), (2, "v_a")}


def test_real_other_value_is_kept(spark):
    features = spark.createDataFrame(
        [(i, "A", "OTHER" if i % 2 else "CLERK") for i in range(10)] + [(10, "B", "RARE")],
        "record_id bigint, agency_name string, title_description string",
    )
    out = {
        r["record_id"]: r["title_description"]
        for r in encoding.collapse_rare(features, PayrollSettings(top_agencies=1, top_titles=2)).collect()
    }
    assert out[1] == "OTHER" and out[0] == "CLERK" and out[10] == "OTHER"


def test_duplicate_rows_collapse_to_one_current_row(spark):
    raw = spark.createDataFrame([raw_row(1)] * 5, RAW_SCHEMA)
    assert cleaning.latest_versions(raw).count() == 1
    assert summaries.stage_counts(raw).first()["raw_rows"] == 5


def test_equal_residuals_histogram(spark):
    rows = [(i, "test", 10.0, 4.0) for i in range(7)]
    hist = evaluation.residual_histogram(spark.createDataFrame(rows, SALARY_SCHEMA)).collect()
    assert sum(r["n"] for r in hist) == 7
    assert math.isclose(min(r["bin_lo"] for r in hist), 5.5) and math.isclose(max(r["bin_hi"] for r in hist), 6.5)
