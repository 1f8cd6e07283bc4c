"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from wagewise.plans import reports


def test_distinct_titles_within_five_percent(spark, sf01):
    approx = {r["agency_name"]: (r["n"], r["titles"]) for r in reports.approx_distinct_titles(spark, sf01).collect()}
    raw = spark.read.parquet(f"{sf01}/pay_records.parquet")
    exact = {
        r["agency_name"]: (r["n"], r["titles"])
        for r in raw.groupBy("agency_name")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("title_description").alias("titles"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    close = sum(
        1 for k, (n, t) in exact.items() if approx[k][0] == n and abs(approx[k][1] - t) <= 0.05 * max(t, 1)
    )
    assert close >= 0.95 * len(exact)


def _rank_ok(values, q, p, n):
    below = sum(1 for v in values if v < q)
    at_most = sum(1 for v in values if v <= q)
    # Some rank of q among the values lies within 0.01 n of p n.
    return q in values and below - 0.01 * n <= p * n <= at_most + 0.01 * n


def test_salary_deciles_rank_error(spark, sf01):
    clean = reports._clean(spark, sf01)
    groups = {}
    for r in clean.select("work_location_borough", F.col("base_salary").cast("double").alias("s")).collect():
        groups.setdefault(r["work_location_borough"], []).append(r["s"])
    for r in reports.approx_salary_quantiles(spark, sf01).collect():
        values = groups[r["work_location_borough"]]
        assert r["n"] == len(values)
        assert r["p10"] <= r["p50"] <= r["p90"]
        for p, q in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            assert _rank_ok(values, q, p, len(values))


def test_numeric_summary_approx_matches_exact_moments(spark, sf01):
    exact = {r["column_name"]: r for r in reports.numeric_summary(spark, sf01).collect()}
    clean = reports._clean(spark, sf01)
    for r in reports.numeric_summary_approx(spark, sf01).collect():
        e = exact[r["column_name"]]
        assert (r["count"], r["min"], r["max"]) == (e["count"], e["min"], e["max"])
        assert abs(r["mean"] - e["mean"]) <= 1e-9 * abs(e["mean"])
        assert abs(r["stddev"] - e["stddev"]) <= 1e-9 * abs(e["stddev"])
        assert r["min"] <= r["q25"] <= r["q50"] <= r["q75"] <= r["max"]
        values = [x[0] for x in clean.select(F.col(r["column_name"]).cast("double")).collect() if x[0] is not None]
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            assert _rank_ok(values, q, p, len(values))


def test_approx_auc_within_half_a_percent(spark, sf01):
    exact = reports.roc_auc(spark, sf01).first()["auc"]
    approx = reports.approx_roc_auc(spark, sf01).first()["auc"]
    assert abs(exact - approx) <= 0.005
