"""Score ranges follow the data: narrow bands split, and frequent values stand alone."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from wagewise.operators import evaluation
from wagewise.operators.ranking import running_totals, with_even_ranges


def test_narrow_band_is_split(spark):
    scores = spark.range(20_000).select((0.7 + F.col("id") * 1e-12).alias("s"))
    sizes = Counter(r["_bucket"] for r in with_even_ranges(scores, "s", 100).collect())
    assert max(sizes.values()) <= 20_000 * 0.015


def test_ranges_keep_the_order_of_odd_values(spark):
    values = [float("-inf"), -1.0, -0.0, 0.0, 5e-324, 0.5, 0.5, 0.5, 1.0, float("inf"), float("nan")]
    rows = with_even_ranges(spark.createDataFrame([(v,) for v in values], "v double"), "v", 4).orderBy("v").collect()
    buckets = [r["_bucket"] for r in rows]
    assert buckets == sorted(buckets)
    assert with_even_ranges(spark.createDataFrame([], "v double"), "v").count() == 0


def test_running_totals_in_a_narrow_band(spark):
    rows = spark.range(5_000).select((0.9 + F.col("id") * 1e-13).alias("s"), F.lit(1).alias("n"))
    got = [r["n_cum"] for r in running_totals(rows, "s", ["n"]).orderBy("s").collect()]
    assert got == list(range(1, 5_001))


@pytest.mark.parametrize("step", [1e-9, 1e-4])
def test_auc_of_close_scores(spark, step):
    scores = spark.range(4_000).select(
        (0.5 + F.col("id") * step).alias("probability"), (F.col("id") >= 2_000).cast("int").alias("actual"),
        F.lit("test").alias("split"))
    assert evaluation.roc_auc(scores).first()["auc"] == 1.0
    assert evaluation.approx_roc_auc(scores).first()["auc"] > 0.995


def test_approximate_auc_beside_a_very_frequent_score(spark):
    # Nine of ten rows are positives with one score; all negatives lie just above it.
    scores = spark.range(10_000).select(
        F.when(F.col("id") < 9_990, 0.5).otherwise(0.5 + F.col("id") * 1e-12).alias("probability"),
        (F.col("id") < 9_990).cast("int").alias("actual"), F.lit("test").alias("split"))
    assert evaluation.approx_roc_auc(scores).first()["auc"] == 0.0
