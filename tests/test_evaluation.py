"""Metrics and curves on small scored tables built here, checked by hand or by brute force."""

from __future__ import annotations

import itertools
import math

import pytest

from wagewise.operators import evaluation

SALARY_SCHEMA = "record_id bigint, split string, actual double, predicted double"
RISK_SCHEMA = "record_id bigint, split string, actual int, probability double, predicted int"


def salary(spark, rows):
    return spark.createDataFrame(rows, SALARY_SCHEMA)


def risk(spark, pairs, split="test"):
    rows = [(i, split, a, p, int(p > 0.5)) for i, (a, p) in enumerate(pairs)]
    return spark.createDataFrame(rows, RISK_SCHEMA)


def test_regression_metrics_small_example(spark):
    rows = [(i, "test", a, p) for i, (a, p) in enumerate(
        [(20e3, 22e3), (40e3, 38e3), (60e3, 60e3), (80e3, 88e3)])]
    m = evaluation.regression_metrics(salary(spark, rows)).first()
    assert m["test_r2"] == pytest.approx(0.964)
    assert m["test_rmse"] == pytest.approx(4242.6407, rel=1e-7)
    assert m["test_mae"] == pytest.approx(3000.0)
    assert m["train_r2"] is None


def test_constant_target_r2(spark):
    exact = [(1, "test", 5.0, 5.0), (2, "test", 5.0, 5.0)]
    off = [(1, "test", 5.0, 5.0), (2, "test", 5.0, 6.0)]
    assert evaluation.regression_metrics(salary(spark, exact)).first()["test_r2"] == 1.0
    assert evaluation.regression_metrics(salary(spark, off)).first()["test_r2"] == 0.0


def brute_auc(pairs):
    pos = [p for a, p in pairs if a == 1]
    neg = [p for a, p in pairs if a == 0]
    wins = sum(1.0 if x > y else 0.5 if x == y else 0.0 for x, y in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_roc_auc_matches_pair_counting(spark):
    pairs = [(1, 0.9), (1, 0.7), (1, 0.5), (1, 0.1), (0, 0.7), (0, 0.2), (0, 0.1)]
    auc = evaluation.roc_auc(risk(spark, pairs)).first()["auc"]
    assert auc == pytest.approx(2 / 3)
    assert auc == pytest.approx(brute_auc(pairs))


def test_auc_is_null_with_one_class(spark):
    df = risk(spark, [(1, 0.4), (1, 0.9)])
    assert evaluation.roc_auc(df).first()["auc"] is None
    assert evaluation.roc_curve(df).count() == 0


def test_roc_curve_starts_at_origin_and_never_falls(spark):
    pairs = [(i % 3 == 0, round((i * 37 % 101) / 100, 2)) for i in range(300)]
    pairs = [(int(a), p) for a, p in pairs]
    curve = sorted(evaluation.roc_curve(risk(spark, pairs)).collect(), key=lambda r: r["point"])
    assert curve[0]["threshold"] == math.inf and curve[0]["fpr"] == 0 and curve[0]["tpr"] == 0
    assert curve[-1]["fpr"] == 1 and curve[-1]["tpr"] == 1
    assert [r["point"] for r in curve] == list(range(len(curve)))
    for a, b in zip(curve, curve[1:]):
        assert b["fpr"] >= a["fpr"] and b["tpr"] >= a["tpr"]


def test_threshold_table_counts_add_up(spark):
    pairs = [(1, 0.9), (0, 0.9), (1, 0.3), (0, 0.1)]
    rows = {r["threshold"]: r for r in evaluation.threshold_table(risk(spark, pairs)).collect()}
    assert (rows[0.9]["tp"], rows[0.9]["fp"], rows[0.9]["fn"], rows[0.9]["tn"]) == (1, 1, 1, 1)
    assert rows[0.1]["recall"] == 1.0
    assert all(r["tp"] + r["fp"] + r["fn"] + r["tn"] == 4 for r in rows.values())


def test_confusion_matrix_always_has_four_cells(spark):
    cells = evaluation.confusion_matrix(risk(spark, [(0, 0.1), (0, 0.2)])).collect()
    assert sorted((c["actual"], c["predicted"], c["n"]) for c in cells) == [(0, 0, 2), (0, 1, 0), (1, 0, 0), (1, 1, 0)]


def test_no_predicted_positives_gives_zero_precision(spark):
    m = evaluation.classification_metrics(risk(spark, [(1, 0.1), (0, 0.2)])).first()
    assert (m["precision"], m["recall"], m["f1"]) == (0.0, 0.0, 0.0)


def test_residual_histogram_bins(spark):
    rows = [(i, "test", float(i), 0.0) for i in range(101)]
    hist = sorted(evaluation.residual_histogram(salary(spark, rows)).collect(), key=lambda r: r["bin"])
    assert len(hist) == 50 and sum(r["n"] for r in hist) == 101
    assert hist[-1]["n"] == 3  # 98, 99 and the maximum 100
    equal = [(1, "test", 3.0, 1.0), (2, "test", 3.0, 1.0)]
    same = evaluation.residual_histogram(salary(spark, equal)).collect()
    assert sum(r["n"] for r in same) == 2 and min(r["bin_lo"] for r in same) == pytest.approx(1.5)
    assert evaluation.residual_histogram(salary(spark, [(1, "train", 1.0, 1.0)])).count() == 0


def test_balanced_weights(spark):
    labels = spark.createDataFrame([(0,)] * 9 + [(1,)], "actual int")
    w = {r["actual"]: r["weight"] for r in evaluation.balanced_class_weights(labels).collect()}
    assert w[0] == pytest.approx(10 / 18) and w[1] == pytest.approx(5.0)
