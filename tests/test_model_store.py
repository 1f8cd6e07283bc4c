"""Stored models outlive their session and their data; splits never do."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wagewise.plans import training
from wagewise.settings import RiskModelParams, SalaryModelParams
from wagewise.sources.tables import read_table

SMALL = RiskModelParams(num_trees=5, max_depth=3)


@pytest.fixture()
def folder(spark, sf001, scratch) -> str:
    read_table(spark, sf001, "pay_records").write.parquet(f"{scratch}/pay_records.parquet")
    return scratch


def test_new_records_change_the_split_and_score_without_a_refit(spark, folder, sf001):
    _, rows, path = training.fit_risk_model(spark, folder, SMALL)
    before = rows.count()
    more = read_table(spark, sf001, "pay_records").withColumns(
        {"record_id": F.col("record_id") + 10**9,
         "agency_name": F.when(F.col("agency_name").isNotNull(), "AN AGENCY NOT SEEN BEFORE")})
    more.write.mode("append").parquet(f"{folder}/pay_records.parquet")
    model, rows, again = training.fitted_risk_model(spark.newSession(), folder, SMALL)
    assert again == path and rows.count() == 2 * before
    scores = training.score_current_records(spark, folder, params=SMALL)
    assert scores.count() == 2 * before and scores.where("probability IS NULL").count() == 0


def test_models_lie_outside_the_session_folder(spark, folder):
    root = training.model_folder(spark, "risk", folder, SMALL)
    assert spark.sparkContext.getCheckpointDir() is None or not root.startswith(spark.sparkContext.getCheckpointDir())
    assert training.latest_model(spark, root) is None


def test_a_fitted_salary_model_equals_its_stored_copy(spark, folder):
    params = SalaryModelParams(max_iter=3, max_depth=3)
    fitted, rows = training.fit_salary_model(spark, folder, params)
    stored, _ = training.fitted_salary_model(spark, folder, params)
    both = [dict(training.models.score_salary(m.pipeline, rows).collect()) for m in (fitted, stored)]
    assert both[0] == both[1] and len(both[0]) == rows.count()
