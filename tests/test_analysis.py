"""Jobs over annual pay, pay effects, backtests and the whole analysis, with small models."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wagewise.operators import encoding, evaluation, pay_effects
from wagewise.plans import analysis, training
from wagewise.settings import RiskModelParams, SalaryModelParams

TREES = SalaryModelParams(max_iter=3, max_depth=4)
FOREST = RiskModelParams(num_trees=5, max_depth=5)


def test_salary_effects_match_a_direct_fit(spark, sf01):
    got = {r["feature"]: r for r in analysis.salary_effects(spark, sf01).collect()}
    rows = encoding.collapse_rare(training.salary_features(spark, sf01)).toPandas()
    columns = {"intercept": np.ones(len(rows)), "years_of_service": rows["years_of_service"].to_numpy()}
    for c in pay_effects.CATEGORICAL:
        counts = rows[c].astype(str).value_counts()
        for value in sorted(counts.index, key=lambda v: (-counts[v], v))[1:]:
            columns[f"{c}_{value}"] = (rows[c].astype(str) == value).to_numpy(float)
    x, y = np.column_stack(list(columns.values())), rows["base_salary"].astype(float).to_numpy()
    effects, *_ = np.linalg.lstsq(x, y, rcond=None)
    variance = ((y - x @ effects) ** 2).sum() / (len(y) - x.shape[1])
    errors = np.sqrt(variance * np.diag(np.linalg.inv(x.T @ x)))
    assert set(got) == set(columns)
    assert [got[c]["effect"] for c in columns] == pytest.approx(list(effects), rel=1e-5, abs=1e-3)
    assert [got[c]["std_error"] for c in columns] == pytest.approx(list(errors), rel=1e-5)


def test_salary_effects_of_few_rows(spark):
    schema = ("base_salary double, years_of_service double, fiscal_year int, agency_name string, "
              "work_location_borough string, title_description string, pay_basis string, leave_status string")
    row = (50000.0, 3.0, 2024, "A", "B", "T", "per Annum", "ACTIVE")
    assert pay_effects.salary_effects(spark.createDataFrame([], schema)).count() == 0
    alone = pay_effects.salary_effects(spark.createDataFrame([row], schema)).collect()
    assert {r["feature"] for r in alone} == {"intercept", "years_of_service"}
    assert all(r["std_error"] is None for r in alone)


def test_highest_score_stays_on_the_roc_curve(spark):
    scores = spark.createDataFrame(
        [(i, "test", i % 2, p) for i, p in enumerate([0.9, 0.9, 0.6, 0.6, 0.3, 0.3])],
        "record_id int, split string, actual int, probability double")
    got = [(r["threshold"], r["fpr"]) for r in evaluation.roc_curve(scores).orderBy("point").collect()]
    assert got == [(float("inf"), 0.0), (0.9, pytest.approx(1 / 3)), (0.3, 1.0)]


def test_full_title_model(spark, sf01, scratch):
    metrics = analysis.train_full_title_salary(spark, sf01, f"{scratch}/job", params=TREES).first()
    assert metrics["r2_gap"] == pytest.approx(metrics["train_r2"] - metrics["test_r2"])
    written = spark.read.option("header", True).csv(f"{scratch}/job/predictions")
    rows = training.salary_split(spark, sf01)
    assert written.count() == rows.where("split = 'test'").count()
    titles = spark.read.parquet(f"{scratch}/job/title_pay")
    assert titles.count() == rows.where("split = 'train'").select("title_description").distinct().count()


def test_backtest_by_year(spark, sf01, scratch):
    got = {r["test_year"]: r for r in analysis.backtest_risk_by_year(spark, sf01, f"{scratch}/job", params=FOREST).collect()}
    years = {r["fiscal_year"]: r for r in training.risk_features(spark, sf01).groupBy("fiscal_year").agg(
        F.count("*").alias("n"), F.sum("at_risk").alias("risky")).collect()}
    assert set(got) == {2024, 2025}
    for year, r in got.items():
        assert r["train_rows"] == sum(x["n"] for y, x in years.items() if y < year)
        assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == r["test_rows"] == years[year]["n"]
        assert r["tp"] + r["fn"] == years[year]["risky"]


def test_budget_uses_the_stored_model(spark, sf01, scratch):
    errors = analysis.salary_model_by_pay_basis(spark, sf01, f"{scratch}/scores", TREES).collect()
    assert all(r["mae"] <= r["rmse"] + 1e-6 and abs(r["bias"]) <= r["mae"] + 1e-6 for r in errors)
    root = training.model_folder(spark, "annual-salary", sf01, TREES)
    stored = training.latest_model(spark, root)
    budget = analysis.forecast_salary_budget(spark, sf01, f"{scratch}/budget", TREES)
    assert training.latest_model(spark, root) == stored
    staff = analysis.annualised_salary(spark, sf01).where("valid AND fiscal_year = 2025")
    total = budget.agg(F.sum("headcount").alias("n"), F.sum("current_salary"), F.sum("forecast_salary")).first()
    assert 0 < total["n"] <= staff.count()
    assert total[2] == pytest.approx(float(total[1]), rel=0.1)


def test_whole_analysis(spark, sf001, scratch):
    row = analysis.run_payroll_analysis(spark, sf001, f"{scratch}/job", TREES, FOREST).first()
    assert row["clean_rows"] == training.clean(spark, sf001).count()
    assert 0 <= row["tenure_share"] + row["location_share"] + row["agency_share"] <= 1 + 1e-9
    assert spark.read.parquet(f"{scratch}/job/risk_factors").count() == 3
