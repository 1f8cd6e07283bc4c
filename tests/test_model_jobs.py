"""The model jobs through their entry points, with small models."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from wagewise.operators import models
from wagewise.plans import training
from wagewise.settings import RiskModelParams, SalaryModelParams

SALARY = SalaryModelParams(max_iter=4, max_depth=3)
RISK = RiskModelParams(num_trees=5, max_depth=4)


@pytest.fixture(scope="module")
def folder(sf001, tmp_path_factory) -> str:
    """Tables of their own, so that no stored model of other tests counts."""
    path = tmp_path_factory.mktemp("tables")
    shutil.copy(f"{sf001}/pay_records.parquet", path)
    return str(path)


def test_salary_jobs(spark, folder, scratch):
    metrics = training.train_evaluate_salary(spark, folder, f"{scratch}/job", params=SALARY).first()
    assert metrics["test_mae"] > 0 and metrics["passed"] == (metrics["test_r2"] >= 0.6)
    stored = models.load_model(spark.read.json(f"{scratch}/job/model").first()["path"])
    rows = training.salary_split(spark, folder)
    n_test = rows.where("split = 'test'").count()
    assert spark.read.option("header", True).csv(f"{scratch}/job/predictions").count() == n_test
    scores = {r["record_id"]: r["predicted"] for r in training.predict_salary(spark, folder, SALARY).collect()}
    assert scores == {r["record_id"]: r["predicted"] for r in models.score_salary(stored.pipeline, rows).collect()}
    assert training.train_salary_model(spark, folder, SALARY).count() == n_test

    diagnostics = training.salary_diagnostics(spark, folder, f"{scratch}/diagnostics", SALARY).collect()
    assert len(diagnostics) == n_test
    assert all(r["residual"] == pytest.approx(r["actual"] - r["predicted"]) for r in diagnostics)
    assert spark.read.parquet(f"{scratch}/diagnostics/residual_histogram").agg(F.sum("n")).first()[0] == n_test


def test_risk_jobs_after_other_rows_were_observed(spark, folder, scratch):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    fitted, rows, _ = training.fit_risk_model(spark, folder, RISK)
    fresh = {r["record_id"]: r["probability"] for r in models.score_risk(fitted.pipeline, rows).collect()}
    assert fresh == {r["record_id"]: r["probability"] for r in training.predict_risk(spark, folder, RISK).collect()}
    n_test = rows.where("split = 'test'").count()
    assert training.train_risk_model(spark, folder, RISK).count() == n_test
    auc = training.risk_diagnostics(spark, folder, f"{scratch}/diagnostics", RISK).first()
    assert 0.5 < auc["auc"] <= 1
    assert spark.read.parquet(f"{scratch}/diagnostics/confusion_matrix").agg(F.sum("n")).first()[0] == n_test

    table = training.feature_importance(spark, folder, SALARY, RISK).groupBy("model").agg(F.sum("importance").alias("all")).collect()
    assert {r["model"]: r["all"] for r in table} == {"salary": pytest.approx(1), "risk": pytest.approx(1)}


def test_matrices_have_a_slot_per_input(spark, folder):
    for job, label in ((training.feature_matrix, "base_salary"), (training.risk_feature_matrix, "at_risk")):
        found = job(spark, folder).collect()
        rows = {r["record_id"]: r for r in (training.salary_features if label == "base_salary" else training.risk_features)(spark, folder).collect()}
        assert {r["record_id"]: r["label"] for r in found} == {i: pytest.approx(float(r[label])) for i, r in rows.items()}
        assert len({len(r["features"]) for r in found}) == 1
        first = [r["features"][0] for r in found]  # scaled: mean 0, deviation 1
        assert sum(first) == pytest.approx(0, abs=1e-6) and sum(x * x for x in first) == pytest.approx(len(first))
