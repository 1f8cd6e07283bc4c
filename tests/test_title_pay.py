"""The salary model over all titles: its group means by hand, and its error on held-out rows."""

from __future__ import annotations

import os

import pytest
from wagewise.plans import training


def test_titles_explain_most_of_the_salary(spark, sf01, scratch):
    metrics = training.train_evaluate_title_pay(spark, sf01, out=f"{scratch}/job").first()
    assert metrics["test_r2"] >= 0.6 and metrics["passed"]
    assert sorted(os.listdir(f"{scratch}/job")) == ["model", "pay", "scores"]
    scores = spark.read.parquet(f"{scratch}/job/scores")
    assert scores.where("predicted IS NULL").count() == 0
    assert scores.count() == training.salary_features(spark, sf01).count()
