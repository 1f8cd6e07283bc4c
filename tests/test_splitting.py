"""Splits are exact in size, repeatable, and independent of partitioning."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wagewise.operators.ranking import largest_remainder
from wagewise.operators.splitting import stratified_split, holdout_size, train_test_split


def test_test_size_is_exact():
    assert holdout_size(15, 0.2) == 3
    assert holdout_size(10219, 0.2) == 2044
    assert holdout_size(0, 0.2) == 0


def test_split_is_exact_and_partition_independent(spark):
    df = spark.range(0, 5003).select(F.col("id").alias("record_id"), (F.col("id") % 7).alias("x"))
    a = {r["record_id"]: r["split"] for r in train_test_split(df.repartition(1)).collect()}
    b = {r["record_id"]: r["split"] for r in train_test_split(df.repartition(13)).collect()}
    assert a == b
    assert sum(v == "test" for v in a.values()) == math.ceil(5003 * 0.2)


def test_stratified_quotas(spark):
    df = spark.range(0, 2000).select(
        F.col("id").alias("record_id"), F.when(F.col("id") % 11 == 0, 1).otherwise(0).alias("at_risk")
    )
    rows = stratified_split(df, "at_risk").collect()
    n, n1 = len(rows), sum(r["at_risk"] for r in rows)
    total = math.ceil(0.2 * n)
    test = [r for r in rows if r["split"] == "test"]
    assert len(test) == total
    t1 = sum(r["at_risk"] for r in test)
    assert abs(t1 - total * n1 / n) <= 1
    assert abs((total - t1) - total * (n - n1) / n) <= 1


@settings(max_examples=50, deadline=None)
@given(st.dictionaries(st.integers(0, 5), st.integers(0, 1000), min_size=1, max_size=4), st.integers(0, 500))
def test_largest_remainder_shares(counts, total):
    n = sum(counts.values())
    if n == 0 or total > n:
        return
    shares = largest_remainder(total, counts)
    assert sum(shares.values()) == total
    for g, c in counts.items():
        assert abs(shares[g] - total * c / n) < 1


def test_empty_table_splits(spark):
    df = spark.createDataFrame([], "record_id bigint, at_risk int")
    assert train_test_split(df).count() == 0
    assert stratified_split(df, "at_risk").count() == 0
