"""Model invariants, on a small feature table built here and small model sizes."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from wagewise.operators import models
from wagewise.settings import RISK_LEAKY, RiskModelParams, SalaryModelParams

SMALL_GBT = SalaryModelParams(max_iter=10, max_depth=3)
SMALL_FOREST = RiskModelParams(num_trees=10, max_depth=5)

SALARY_SCHEMA = (
    "record_id bigint, base_salary decimal(18,2), fiscal_year int, years_of_service double, "
    "years_squared double, years_cubed double, seniority_tier int, service_decade int, is_senior int, "
    "agency_name string, work_location_borough string, title_description string, pay_basis string, "
    "leave_status string, at_risk int"
)


def feature_rows(n=600, seed=7):
    rng = random.Random(seed)
    # Category text includes a dot, a quote and a backslash; made up for the test.
    agencies = ["AGENCY A", "AGENCY B", "AGENCY C.D", "O'HARA BOARD"]
    titles = ["CLERK", "ANALYST \"DATA\"", "PATH\\ENGINEER", "OTHER", "NURSE"]
    rows = []
    for i in range(n):
        y = rng.uniform(0, 40)
        a, t = rng.randrange(len(agencies)), rng.randrange(len(titles))
        salary = 40000 + 8000 * t + 3000 * a + 900 * y + rng.uniform(-2000, 2000)
        rows.append((i, round(salary, 2), 2023 + i % 3, y, y * y, y ** 3, min(6, 1 + int(y // 5)), int(y // 10),
                     int(y >= 15), agencies[a], "EASTMOOR" if i % 2 else "WESTFIELD", titles[t], "per Annum",
                     "ACTIVE", int(a == 0 and t < 2)))
    return rows


@pytest.fixture(scope="module")
def table(spark):
    from decimal import Decimal

    rows = [r[:1] + (Decimal(str(r[1])),) + r[2:] for r in feature_rows()]
    return spark.createDataFrame(rows, SALARY_SCHEMA).withColumn(
        "ot_hours", F.lit(None).cast("decimal(18,2)")
    )


def test_salary_model_scores_and_reloads(spark, table, scratch):
    fitted = models.train_salary_model(table, SMALL_GBT)
    before = {r["record_id"]: r["predicted"] for r in models.score_salary(fitted.pipeline, table).collect()}
    path = f"{scratch}/salary"
    models.save_model(fitted, path)
    loaded = models.load_model(path)
    after = {r["record_id"]: r["predicted"] for r in models.score_salary(loaded.pipeline, table).collect()}
    assert before == after
    assert loaded.slots == fitted.slots
    importances = models.importance_table(fitted, spark).collect()
    assert sum(r["importance"] for r in importances) == pytest.approx(1.0)
    assert {r["feature"] for r in importances} >= {"years_of_service", "title_description_NURSE"}


def test_unseen_categories_score(spark, table):
    fitted = models.train_salary_model(table, SMALL_GBT)
    unseen = table.limit(3).withColumn("agency_name", F.lit("NEVER SEEN")).withColumn(
        "work_location_borough", F.lit("ATLANTIS")
    )
    assert all(r["predicted"] == r["predicted"] for r in models.score_salary(fitted.pipeline, unseen).collect())


def test_risk_model_probabilities_and_features(spark, table):
    fitted = models.train_risk_model(table, None, SMALL_FOREST)
    scored = models.score_risk(fitted.pipeline, table).collect()
    assert all(0.0 <= r["probability"] <= 1.0 for r in scored)
    assert all(r["predicted"] == int(r["probability"] > 0.5) for r in scored)
    sources = {source for _, source in fitted.slots}
    assert not sources & set(RISK_LEAKY)


def test_dummy_coding_drops_first_level(spark, table):
    prep = models.fit_preprocessing(table, models.SALARY_SPEC)
    names = [n for n, _ in prep.slots]
    # Levels in code-point order: 'AGENCY A' is the baseline, and 'PATH\ENGINEER' sorts after 'OTHER'.
    assert "agency_name_AGENCY A" not in names and "agency_name_O'HARA BOARD" in names
    assert names.index("title_description_OTHER") < names.index("title_description_PATH\\ENGINEER")


def test_sql_literals_escape_quotes_and_backslashes(spark):
    for text in ["O'HARA", "PATH\\ENGINEER", "ANALYST \"DATA\"", "a\\'b"]:
        assert spark.sql(f"SELECT {models.sql_string(text)} AS v").first()["v"] == text
